"""Repeated passages, vector codes and ranked search against brute-force versions, on made-up rows."""

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import lexical_search, repeated_text, vector_codes
from fleetledger.llm.suffix_array import suffix_array


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(rng.choice([2, 3, 5])) for _ in range(rng.randrange(40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array([]) == []


def cut_by_hand(rows, width):
    """Every string of each text is looked up in a table of all strings."""
    first = {}
    known = [(d, d if d is not None else math.inf, (text or "").encode()) for d, text in rows]
    for _, order, text in known:
        for i in range(len(text) - width + 1):
            first[text[i : i + width]] = min(first.get(text[i : i + width], math.inf), order)
    found = []
    for d, order, text in known:
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if first[text[i : i + width]] < order:
                gone[i : i + width] = b"\1" * width
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        found.append((d, len(text), spans, bytes(x for x, y in zip(text, gone, strict=True) if not y)))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(2, 7))) for _ in range(12)]
    shared = [" ".join(rng.choices(words, k=30)) for _ in range(6)]
    # No id, equal ids, repeated rows, one letter over and over, zero bytes, and texts that share passages.
    rows = [(None, None), (None, shared[0]), (1, ""), (2, "a" * 500), (3, "a" * 300 + "b"), (3, "xx" + "a" * 300 + "b"), (4, shared[1]),
            (5, shared[1]), (5, shared[1]), (6, "\0" * 80), (7, "z" + "\0" * 60), (8, "long " * 30_000)]
    for d in range(10, 120):
        text = " ".join(rng.choices(words, k=rng.randrange(1, 50)))
        if rng.random() < 0.6:
            text += " " + rng.choice(shared)[rng.randrange(40) :] + " " + " ".join(rng.choices(words, k=8))
        rows.append((d, text))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("setting", [{}, {"block_bytes": 3000, "array_symbols": 500}, {"block_bytes": 3000, "most_blocks": 2}, {"width": 24}])
def test_repeated_text_equals_a_table_of_all_strings(spark, passages, setting):
    documents = spark.createDataFrame([(*row, "clash") for row in passages], "doc_id long, text string, kept string")
    found = repeated_text.remove_repeats(documents, **setting).collect()
    got = [(r.doc_id, r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in found]
    assert sorted(got, key=str) == cut_by_hand(passages, setting.get("width", 50))
    assert repeated_text.remove_repeats(documents.where("false")).count() == 0


def codes_by_hand(rows, entries=256, rounds=4):
    """Every part is compared with every entry."""
    usable = [(i, label, v) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda row: row[0])
    parts = np.split(np.array([[math.floor(1024 * x) for x in v] for _, _, v in usable]), 4, axis=1)
    books = [part[:entries].copy() for part in parts]

    def nearest(part, book):
        distance = ((part[:, None] - book) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        for part, book in zip(parts, books, strict=True):
            code, _ = nearest(part, book)
            for e in set(code.tolist()):
                book[e] = part[code == e].sum(axis=0) // (code == e).sum()
    found = [nearest(part, book) for part, book in zip(parts, books, strict=True)]
    text = ["".join(f"{code[k]:02x}" for code, _ in found) for k in range(len(usable))]
    return sorted(zip([i for i, _, _ in usable], text, sum(e for _, e in found).tolist(), strict=True)), books


def test_vector_codes_equal_a_full_comparison(spark):
    rng = random.Random(5)
    rows = [(k, [rng.gauss(k % 3, 0.1) for _ in range(8)], k % 4 or None) for k in range(700)]
    rows += [(700 + k, rows[k % 5][1], 1) for k in range(300)]
    rows += [(2000, None, 1), (2001, [0.0] * 7 + [None], 1), (2002, [0.0] * 7 + [math.inf], None), (2003, [math.nan] * 8, 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("clash"))
    single = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    for entries in (256, 16):
        found, books = vector_codes.encode(vectors, entries=entries)
        want, want_books = codes_by_hand(single, entries)
        assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == want
        assert vector_codes.codebooks_digest(books) == vector_codes.codebooks_digest(want_books)
    few, books = vector_codes.encode(vectors.where("vec_id < 3"))
    assert few.count() == 3 and len(books[0]) == 3 and few.agg(F.max("error")).first()[0] == 0
    assert vector_codes.encode(vectors.where("false"))[0].count() == 0
    with pytest.raises(ValueError, match="same length"):
        vector_codes.encode(spark.createDataFrame([(1, [1.0] * 8, 1), (2, [1.0] * 4, 1)], "vec_id long, embedding array<float>, label int"))


def test_boxes_narrow_the_entries_of_close_points():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(0, 50, (500, 4)) + 1000 * k for k in range(10)])
    blocks = vector_codes.flat_blocks(points)
    assert vector_codes.shortlists(blocks["low"], blocks["high"], points[::50]).mean() < 0.3
    steps = points[blocks["order"]]
    assert np.abs(np.diff(steps, axis=0)).sum() < 0.2 * np.abs(np.diff(rng.permutation(points), axis=0)).sum()


def search_by_hand(documents, items, k):
    """Every item is scored against every document."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def terms(text):
        return [t.translate(lower) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(d, Counter(terms(text))) for d, text in documents]
    number, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 25 + 75 * sum(c.values()) * number // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)
            )
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        found += [(item, rank + 1, d, -score) for rank, (score, _, _, d) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def test_search_equals_scoring_all_documents(spark):
    rng = random.Random(7)
    words = ["Tree", "tree", "house", "ünï", "7", "a", "the", "über-all", "x_y", "rare"]
    texts = [" ".join(rng.choices(words[:9], k=rng.choice([1, 3, 3, 3, 20, 400]))) for _ in range(300)]
    documents = [*enumerate(texts), (None, "tree house"), (None, "tree house"), (900, None), (901, "--"), (902, "tree house"), (902, "rare")]
    items = [(1, "the tree, the house"), (1, "the tree, the house"), (2, None), (3, "unknown"), (4, "rare über"), (5, " ".join(words) * 3)]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("clash"))
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for k, setting in ((10, {}), (3, {"item_bytes": 20})):
        got = [tuple(row) for row in lexical_search.search(table, wanted, k=k, **setting).collect()]
        assert sorted(got, key=str) == search_by_hand(documents, list(dict.fromkeys(items)), k)
    assert lexical_search.search(table.where("false"), wanted).count() == lexical_search.search(table, wanted.where("false")).count() == 0


def test_queries_return_digests(spark, data_root):
    base = f"{data_root}/sf0.001"
    found = repeated_text.run_remove_repeats(spark, base).collect()
    whole = hashlib.sha256(b"").hexdigest()
    assert all((row.n_removed == row.n_bytes) == (row.kept_sha256 == whole) for row in found)
    errors = defaultdict(int)
    codes = vector_codes.run_vector_codes(spark, base).join(spark.read.parquet(f"{base}/embeddings.parquet"), "vec_id").collect()
    for row in codes:
        errors[row.label] += row.error
    assert all(row.label_error == errors[row.label] for row in codes)
