"""Removal of lines that an earlier document has too, up to one edited character.

Equal lines meet by hash. For nearly equal ones, each line is cut into segments, one
more than the edits allowed, so that two lines within that distance share a segment:
lines are looked up by the text, place and partner length of what is left when one
segment is taken out. Pairs that meet are verified by a banded bit-parallel edit
distance.

Lines of one template can share a segment by the thousand. Such a crowd is never
paired up. As its lines only differ in what was taken out, that part alone is cut into
shorter segments and looked up again, down to single characters. Lines that still meet
there are one edit apart, and each needs comparing with the earliest of them only.

The earliest of equal lines stays (smallest document id); a line goes everywhere if an
earlier line is one edit away. Lines shorter than SHORTEST only go if equal.

Defined results for unusual rows: a null text stays null; blank lines always stay; rows
that repeat an id count as one document and keep their rows; rows with a null id are
left as they are; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.components import cut_lineage
from fleetledger.llm.text import read_documents

#: Shorter lines than this differ too much when one character does.
SHORTEST = 20
#: Lines under one key that are still paired up.
CROWD = 24
#: Segments of a line: one more than the edits allowed.
SEGMENTS = 2
#: Segments of what a crowd's lines differ in; up to SHORT characters, each is a segment.
FINER, SHORT = 32, 64
#: Longs of the bitmap that screens lines: four million bits.
SCREEN_WORDS = 1 << 16

_HAS_WORD = r"[^\x20\x09-\x0D]"


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line): the distinct lines with a word of each document."""
    found = documents.where("doc_id IS NOT NULL").select(
        "doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    )
    return found.where(F.col("line").rlike(_HAS_WORD))


def _named(lines: DataFrame, *more: Column | str) -> DataFrame:
    """Two hashes (a, b) name a line; the first alone is enough to find candidates."""
    return lines.select(F.xxhash64("line").alias("a"), F.xxhash64("line", F.lit("b")).alias("b"), *more)


def _keys() -> list[Column]:
    """The keys of `line` (of `n` characters) with one of its SEGMENTS halves taken out each time.

    As a line may be one character longer than its partner, it is looked up under its
    own length and under the one below, for which it leaves out one character more.
    """
    rest = "right(line, {0} - {0} div 2)", "left(line, {0} div 2)"
    return [F.expr(f"xxhash64({n}, {j}, {rest[j].format(n)})") for n in ("n", "(n - 1)") for j in range(SEGMENTS)]


def _meetings(entries: DataFrame, *details: str) -> DataFrame:
    """Pairs (x, y) of lines (column a) under a common key; lines of larger crowds as x, with key and details."""
    # The counts, the join and the groups below need one shuffle.
    entries = entries.repartition("key")
    sizes = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = F.col("size") > CROWD
    # A crowd's lines are groups of their own.
    groups = entries.join(sizes, "key").groupBy("key", crowded.alias("crowded"), F.when(crowded, F.col("a")).alias("alone")).agg(
        F.sort_array(F.collect_set("a")).alias("ids"), *[F.first(name).alias(name) for name in details]
    )
    pairs = "flatten(transform(ids, (x, i) -> transform(slice(ids, i + 2, size(ids)), y -> struct(x, y))))"
    met = F.expr(f"if(crowded, array(struct(alone AS x, cast(null AS bigint) AS y)), {pairs})")
    kept = [F.when(F.col("crowded"), F.col(name)).alias(name) for name in ("key", *details)]
    return cut_lineage(groups.select(F.inline(met).alias("x", "y"), *kept))


def _taken_out(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, order, key, width, rest): the part of a crowd's lines that its key leaves out.

    `width` is the part's length in the shorter lines of the crowd; longer ones have a character more.
    """
    length = f"(n - slot div {SEGMENTS})"
    start, end = (f"int((slot % {SEGMENTS} + {k}) * {length} div {SEGMENTS})" for k in (0, 1))
    lines = crowded.select(F.col("x").alias("a"), "key", "slot").join(texts.withColumn("n", F.length("line")), "a")
    return lines.select(
        "a", "order", "key", F.expr(f"{end} - {start}").alias("width"),
        F.expr(f"substring(line, {start} + 1, n - {start} - ({length} - {end}))").alias("rest"),
    )


def _finer(parts: DataFrame) -> DataFrame:
    """The parts of crowds, cut up: a row for each of their segments taken out, with the key of all else."""
    count = f"if(width > {SHORT}, {FINER}, width)"
    start, end = (f"int((j + {k}) * width div {count})" for k in (0, 1))
    return parts.select("*", F.explode(F.expr(f"sequence(0, {count} - 1)")).alias("j")).select(
        "a", "order",
        F.expr(f"xxhash64(key, j, left(rest, {start}), right(rest, width - {end}))").alias("key"),
        F.expr(f"{end} - {start}").alias("width"),
        F.expr(f"substring(rest, {start} + 1, length(rest) - {start} - (width - {end}))").alias("rest"),
    )


def _one_apart(parts: DataFrame) -> DataFrame:
    """Pairs (x, y) of lines that are equal but for one character, or two in the longer ones.

    All short lines of a key are one replacement apart; a long one is one insertion from
    the short ones whose character it has. Each line is paired with the earliest such line.
    """
    letters = F.split("rest", "")
    shorter = F.length("rest") == 1
    found = parts.select(
        "a", "order", "key", shorter.alias("shorter"),
        F.explode(F.when(shorter, F.concat(F.array(F.lit("")), letters)).otherwise(F.array_distinct(letters))).alias("letter"),
    )
    earliest = found.groupBy("key", "letter").agg(
        F.min(F.when(F.col("shorter"), F.col("order"))).alias("short"), F.min(F.when(~F.col("shorter"), F.col("order"))).alias("long")
    )
    partner = F.when(F.col("shorter") & (F.col("letter") != ""), F.col("long.a")).otherwise(F.col("short.a"))
    pairs = found.join(earliest, ["key", "letter"]).select("a", partner.alias("partner")).where("a != partner")
    return pairs.select(F.least("a", "partner").alias("x"), F.greatest("a", "partner").alias("y"))


def _screened(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The named lines whose `a` is among the wanted ones, and a few others.

    A bitmap of SCREEN_WORDS longs, so of a fixed size, is broadcast: most lines are
    nobody's candidate and their texts need not be shuffled to find that out.
    """
    word, bit = F.pmod("a", F.lit(SCREEN_WORDS)), F.expr("int(shiftrightunsigned(a, 58))")
    bitmap = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(shiftrightunsigned(a, 58)))")).alias("bits"))
    return lines.join(F.broadcast(bitmap), word == F.col("word")).where(F.getbit("bits", bit) == 1).drop("word", "bits")


def within_edits(x: str, y: str, edits: int) -> Column:
    """Whether two columns of characters are at most `edits` insertions, deletions or replacements apart.

    State e has a bit per diagonal of the band, set if that diagonal can be reached with
    e edits. One character of y moves all diagonals at once.
    """
    # Bound once per pair: the optimizer may put a whole expression where a column is named.
    both = F.array(F.struct(F.col(x).alias("x"), F.col(y).alias("y")))
    return F.get(F.transform(both, lambda pair: _within(pair["x"], pair["y"], edits)), F.lit(0))


def _within(x: Column, y: Column, edits: int) -> Column:
    width = 2 * edits + 1
    band = F.lit((1 << width) - 1)

    def step(state: Column, at: Column) -> Column:
        letter = F.get(y, at)
        same = reduce(
            Column.bitwiseOR,
            [F.when(F.get(x, at + (d - edits)) == letter, 1 << d).otherwise(0) for d in range(width)],
        )
        rows = [state["e0"].bitwiseAND(same)]
        for e in range(1, edits + 1):
            before = state[f"e{e - 1}"]
            # A replaced character keeps the diagonal; one only in y, or only in x, moves it down or up.
            moved = before.bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(rows[-1], 1))
            rows.append(state[f"e{e}"].bitwiseAND(same).bitwiseOR(moved).bitwiseAND(band))
        return F.struct(*[row.alias(f"e{e}") for e, row in enumerate(rows)])

    start = F.struct(*[
        F.lit(sum(1 << (edits + t) for t in range(e + 1))).alias(f"e{e}") for e in range(edits + 1)
    ])
    reached = F.aggregate(
        F.when(F.size(y) > 0, F.sequence(F.lit(0), F.size(y) - 1)).otherwise(F.array().cast("array<int>")),
        start, step, lambda state: state[f"e{edits}"],
    )
    # The end lies on the diagonal that the lengths' difference gives.
    end = F.when(F.abs(F.size(x) - F.size(y)) <= edits, F.call_function("shiftleft", F.lit(1), edits + F.size(x) - F.size(y)))
    return F.coalesce(reached.bitwiseAND(end) != 0, F.lit(False))


def _close_lines(lines: DataFrame, keyed: DataFrame) -> DataFrame:
    """(a, b) of the lines that are one edit from a line whose first document is earlier.

    Of two lines that first occur in the same document, the one with the smaller hash counts as earlier.
    """
    met = _meetings(keyed, "slot")
    wanted = met.select(F.explode(F.array("x", "y")).alias("a")).where("a IS NOT NULL")
    found = _screened(_named(lines, "line", "doc_id"), wanted).join(wanted, "a", "left_semi")
    firsts = found.groupBy("a", "b", "line").agg(F.min("doc_id").alias("first"))
    texts = cut_lineage(firsts.select("a", F.struct("first", "a", "b").alias("order"), "line"))
    pairs = met.where("y IS NOT NULL").select("x", "y")
    crowds = _taken_out(met.where("y IS NULL"), texts)
    while not crowds.isEmpty():
        finer = cut_lineage(_finer(crowds))
        met = _meetings(finer.where("width > 1"), "order", "width", "rest")
        pairs = pairs.union(met.where("y IS NOT NULL").select("x", "y")).union(_one_apart(finer.where("width = 1")))
        crowds = met.where("y IS NULL").withColumnRenamed("x", "a")
    both = pairs.distinct().join(texts.toDF("x", "x_order", "x_line"), "x").join(texts.toDF("y", "y_order", "y_line"), "y")
    # Most pairs are far apart, which the built-in bounded distance finds soonest.
    near = both.where(F.levenshtein("x_line", "y_line", 1) >= 0)
    letters = near.select("x_order", "y_order", F.split("x_line", "").alias("x"), F.split("y_line", "").alias("y"))
    close = letters.where(within_edits("x", "y", 1))
    return close.select(F.greatest("x_order", "y_order").alias("later")).select("later.a", "later.b").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, gone): the hashes of each document's lines that an earlier document has, or nearly has."""
    lines = _lines(documents)
    # Fixed-size columns only, so that the lines are summed up in hash tables.
    keys = {f"k{k}": F.when(F.col("n") >= SHORTEST, key) for k, key in enumerate(_keys())}
    named = _named(lines.withColumn("n", F.length("line")), "doc_id", *[key.alias(name) for name, key in keys.items()])
    distinct = cut_lineage(
        named.groupBy("a", "b")
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("uses"), *[F.max(name).alias(name) for name in keys])
    )
    keyed = distinct.where("k0 IS NOT NULL").select("a", F.posexplode(F.array(*keys)).alias("slot", "key"))
    close = _close_lines(lines, keyed)
    # The documents after `first` lose the line; where it is null, all do.
    marked = distinct.where("uses > 1").select("a", "b", "first").union(close.select("a", "b", F.lit(None).cast("long")))
    return (
        _named(lines, "doc_id").join(marked, ["a", "b"]).where("first IS NULL OR doc_id > first")
        .groupBy("doc_id").agg(F.collect_set("a").alias("gone"))
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with their own columns; `text` has lost the lines seen before, in it or earlier."""
    gone = repeated_lines(documents.select("doc_id", "text")).toDF("line_doc_id", "lines_gone")
    joined = documents.join(gone, documents["doc_id"] == gone["line_doc_id"], "left")
    # A blank line gets its number as a mark, so that it is no repeat of another.
    blank = "'\\u0000', i, '\\u0000', line"
    lines = F.expr(f"array_distinct(transform(split(text, '\\n'), (line, i) -> if(line rlike r'{_HAS_WORD}', line, concat({blank}))))")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.coalesce(gone["lines_gone"], F.array().cast("array<long>")), F.xxhash64(line)))
    text = F.regexp_replace(F.array_join(kept, "\n"), "\\x00[0-9]+\\x00", "")
    return joined.select(*[text.alias(name) if name == "text" else documents[name] for name in documents.columns])


def run_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document's id and its text without repeated lines."""
    return drop_repeated_lines(read_documents(spark, base).select("doc_id", "text"))
