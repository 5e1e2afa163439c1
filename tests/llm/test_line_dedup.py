import os
import random

from pyspark.sql import functions as F

from fleetledger.llm.line_dedup import CROWD, drop_repeated_lines, within_edits


def edit_distance(x: str, y: str) -> int:
    """The full distance, without the common start and end of both."""
    start = len(os.path.commonprefix([x, y]))
    x, y = x[start:][::-1], y[start:][::-1]
    end = len(os.path.commonprefix([x, y]))
    x, y = x[end:], y[end:]
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def expected(texts: dict[int, str]) -> dict[int, str]:
    """The rule by brute force: a line goes if equal to an earlier document's, or one edit from an earlier line."""
    first: dict[str, int] = {}
    for doc_id in sorted(texts):
        for line in texts[doc_id].split("\n"):
            if line.strip(" \t"):
                first.setdefault(line, doc_id)
    out = {}
    for doc_id, text in texts.items():
        kept: list[str] = []
        for line in text.split("\n"):
            if not line.strip(" \t"):
                kept.append(line)
            elif line not in kept and first[line] == doc_id and not any(
                first[x] < first[line] and min(len(x), len(line)) >= 20 and edit_distance(x, line) == 1 for x in first
            ):
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_band_equals_full_edit_distance(spark):
    random.seed(3)
    rows = [("".join(random.choices("ab", k=random.randrange(7))), "".join(random.choices("ab", k=random.randrange(7)))) for _ in range(400)]
    rows += [("", ""), ("ü€𝄞", "ü𝄞"), ("ab", "ba")]
    chars = spark.createDataFrame(rows, "x string, y string").select(
        "x", "y", F.expr("if(x = '', array(), split(x, ''))").alias("xs"), F.expr("if(y = '', array(), split(y, ''))").alias("ys")
    )
    for edits in (1, 2):
        for row in chars.select("x", "y", within_edits("xs", "ys", edits).alias("close")).collect():
            assert row.close == (edit_distance(row.x, row.y) <= edits), (row, edits)


def test_equal_and_close_lines_go_but_the_first(spark):
    random.seed(5)
    base = "the quick brown fox jumps over a lazy dog"
    texts = {}
    for doc_id in range(90):
        # One template with another character here and there: more lines than a crowd has.
        at = random.randrange(len(base))
        changed = random.choice([base[:at] + "X" + base[at + 1 :], base[:at] + base[at + 1 :], base[:at] + "YZW" + base[at:]])
        texts[doc_id] = "\n".join([f"only in document {doc_id * 7919} and {doc_id * 104729}", changed, "", "short", "short", " "])
    assert len(texts) > 3 * CROWD
    rows = [(k, v, "kept") for k, v in texts.items()]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone string"))
    assert found.columns == ["doc_id", "text", "gone"]
    assert {row.doc_id: row.text for row in found.collect()} == expected(texts)


def test_crowd_that_differs_in_one_place_of_long_lines(spark):
    random.seed(7)
    before, after = "a long template goes on and on " * 12, " and ends the same way" * 9
    # Letters of a small alphabet in one place: some lines are one edit apart, most are not.
    middles = ["".join(random.choices("abcd", k=random.choice([4, 5]))) for _ in range(150)]
    texts = {doc_id: before + middle + after for doc_id, middle in enumerate(middles)}
    found = drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {row.doc_id: row.text for row in found.collect()} == expected(texts)


def test_unusual_rows(spark):
    rows = [(1, None), (None, "a line of a document without an id"), (2, ""), (3, "same\n\n\nsame"), (3, "same\n\n\nsame"), (4, "same")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, None), (None, "a line of a document without an id"), (2, ""), (3, "same\n\n"), (3, "same\n\n"), (4, "")], key=str
    )
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(empty).count() == 0
