"""Ranked search by words: the best documents for each item of a query set.

A document's score sums a weight per query term, which falls with the number of documents
that hold the term, times an impact, which grows with the term's count in the document and
falls with the document's length. Length only counts through a whole-number normaliser, so
the index groups documents by it. Within such a stratum a term's impact depends on its
count alone: impacts are computed once per count and not per posting, and the largest count
of each term gives a bound on the score of every document there. Strata are visited from
the highest bound down, and those whose bound is below an item's k-th score are skipped.

The query set is searched in blocks of bounded size, each in one pass over the documents;
only terms of the block's items are posted.

Defined results for unusual rows: a null text has no terms; documents without an id come
after all others of the same score; repeated items are ranked once, and different texts
under one item id each on their own; an empty table on either side gives an empty result.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.components import cut_lineage
from fleetledger.llm.text import read_documents

#: Bytes of item texts searched in one pass, and terms of documents indexed by one task, on average.
ITEM_BYTES, TASK_TERMS = 8 << 20, 8 << 20
#: Item and document pairs scored at once.
MOST_SCORES = 4 << 20

_KEPT = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
_FOLDED = bytes(byte if byte in _KEPT else 0x20 for byte in range(0x100)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters, digits and all that is not ASCII, with A-Z lower-cased."""
    return (text or b"").translate(_FOLDED).split()


def normaliser(n: int | np.ndarray, documents: int, total: int) -> int | np.ndarray:
    """100 for a document of average length, of which a quarter is fixed."""
    return 25 + 75 * n * documents // total


def impact(count: np.ndarray, m: int) -> np.ndarray:
    return 1_000_000_000 * count // (1000 * count + 8 * m)


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Queries:
    """A block of items as flat arrays: item, term and weight times count, a row per distinct term of an item."""

    def __init__(self, texts: list[bytes | None]):
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary
        counts = [Counter(number.setdefault(term, len(number)) for term in terms(text)) for text in texts]
        self.size = len(texts)
        self.item = np.repeat(np.arange(len(texts)), [len(c) for c in counts])
        self.term = np.array([t for c in counts for t in c], np.int64)
        self.times = np.array([n for c in counts for n in c.values()], np.int64)

    def weigh(self, weights: np.ndarray) -> None:
        self.weight = weights[self.term] * self.times


class Stratum:
    """Documents with the same normaliser, and their postings by term and count."""

    def __init__(self, m: int, doc: np.ndarray, term: np.ndarray, count: np.ndarray):
        order = np.lexsort((count, term))
        self.docs, self.doc = np.unique(doc[order], return_inverse=True)
        term, count = term[order], count[order]
        counts, place = np.unique(count, return_inverse=True)
        self.impact = impact(counts, m)[place]
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
        self.term, self.first, self.size = term[first], first, np.diff(np.append(first, len(term)))

    def postings(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """For each row of the queries: where its term's postings start, and how many there are."""
        at = np.minimum(np.searchsorted(self.term, queries.term), len(self.term) - 1)
        return self.first[at], np.where(self.term[at] == queries.term, self.size[at], 0)

    def bounds(self, queries: Queries) -> np.ndarray:
        """A score for each item that no document here exceeds."""
        first, size = self.postings(queries)
        # The last posting of a term has its largest count. Sums are exact in doubles below 2 ** 53.
        most = np.where(size > 0, self.impact[first + size - 1], 0)
        return np.bincount(queries.item, queries.weight * most, queries.size)

    def scores(self, queries: Queries, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(item, document, score) of the wanted items and all documents here that score above 0, in parts."""
        first, size = self.postings(queries)
        step = max(1, MOST_SCORES // len(self.docs))
        for start in range(0, len(wanted), step):
            place = np.full(queries.size, -1)
            part = wanted[start : start + step]
            place[part] = np.arange(len(part))
            rows = np.flatnonzero((place[queries.item] >= 0) & (size > 0))
            before = np.cumsum(size[rows]) - size[rows]
            at = np.arange(size[rows].sum()) + np.repeat(first[rows] - before, size[rows])
            pair = np.repeat(place[queries.item[rows]], size[rows]) * len(self.docs) + self.doc[at]
            total = np.bincount(pair, np.repeat(queries.weight[rows], size[rows]) * self.impact[at], len(part) * len(self.docs))
            found = np.flatnonzero(total)
            yield part[found // len(self.docs)], self.docs[found % len(self.docs)], total[found].astype(np.int64)


def best_documents(index: pa.Table, queries: Queries, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, row, score) of each item's k best rows of the index; rows are in the order that decides between equal scores."""
    counts = index["terms"].combine_chunks()
    doc = np.repeat(np.arange(len(index)), counts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    term, count = (index[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
    m = index["m"].to_numpy()[doc]
    order = np.argsort(m, kind="stable")
    edges = np.flatnonzero(np.append(True, m[order][1:] != m[order][:-1])) if len(m) else np.zeros(0, np.int64)
    strata = [Stratum(int(m[own[0]]), doc[own], term[own], count[own]) for own in np.split(order, edges[1:]) if len(own)]
    bounds = [stratum.bounds(queries) for stratum in strata]
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    least = np.ones(queries.size)
    for s in sorted(range(len(strata)), key=lambda s: -bounds[s].max(initial=0)):
        for item, row, score in strata[s].scores(queries, np.flatnonzero(bounds[s] >= least)):
            good = score >= least[item]
            item, row, score = (np.concatenate(pair) for pair in zip(best, (item[good], row[good], score[good]), strict=True))
            order = np.lexsort((row, -score, item))
            item, row, score = item[order], row[order], score[order]
            rank = np.arange(len(item)) - np.searchsorted(item, item)
            best = tuple(x[rank < k] for x in (item, row, score))
            least[item[rank == k - 1]] = score[rank == k - 1]
    return best


def search_block(documents: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    """(item_id, doc_id, score): candidates for the k best documents of each item, k from each task at most."""
    queries = Queries([text.as_py() for text in items["text"]])
    vocabulary = queries.vocabulary

    def posted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, found = [], []
            for text in part["text"]:
                words = terms(text.as_py())
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(counts)
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array([list(c) for c in found], ints), pa.array([list(c.values()) for c in found], ints)],
                ["doc_id", "n", "terms", "counts"],
            )

    index = cut_lineage(documents.mapInArrow(posted, "doc_id long, n long, terms array<int>, counts array<int>"))
    holding, total = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not total:
        return None
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = weight(holding, df)
    queries.weigh(weights)
    ids = items["item_id"].combine_chunks()

    def ranked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(parts)
        if batches:
            rows = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending")])
            item, row, score = best_documents(rows, queries, k)
            found = [ids.take(pa.array(item)), pa.array(item), rows["doc_id"].combine_chunks().take(pa.array(row)), pa.array(score)]
            yield pa.RecordBatch.from_arrays(found, ["item_id", "item", "doc_id", "score"])

    # Ranges of (m, doc_id) keep strata together, and split one that many documents share.
    strata = index.where(F.size("terms") > 0).select(
        F.expr(f"25 + (75 * n * {holding}L) div {total}L").alias("m"), "doc_id", "terms", "counts"
    ).repartitionByRange(total // TASK_TERMS + 1, "m", "doc_id")
    kind = {pa.string(): "string", pa.large_string(): "string"}.get(ids.type, "long")
    return strata.mapInArrow(ranked, f"item_id {kind}, item long, doc_id long, score long")


def search(
    documents: DataFrame, items: DataFrame, *, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """(item id, rank, id, score): each item's `k` best documents with a score above 0, equal scores by ascending id."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    whole = items.schema[item_id_col].dataType.typeName() in ("byte", "short", "integer", "long")
    wanted = items.select(
        F.col(item_id_col).cast("long" if whole else "string").alias("item_id"), F.col(item_text_col).cast("binary").alias("text")
    ).distinct()
    blocks = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes + 1
    found = []
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        candidates = search_block(texts, own, k) if len(own) else None
        if candidates is not None:
            found.append(candidates.withColumn("block", F.lit(block)))
    if not found:
        empty = f"{item_id_col} {'long' if whole else 'string'}, rank int, {id_col} long, score long"
        return spark.createDataFrame([], empty)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_id_col), "rank", F.col("doc_id").alias(id_col), "score")


def run_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten best of all documents for each benchmark item, to find where benchmarks may have leaked."""
    return search(read_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
