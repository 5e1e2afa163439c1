"""Short codes for vectors: each vector is cut into parts, and each part named by its nearest codebook entry.

Codebooks are learned in whole numbers, so that results do not depend on how Spark splits
the work. The vectors are stored once as flat blocks: in each part, neighbours along a
Hilbert curve lie together, with the smallest box around a block's points and their sum.
In a round, distances between a box and the entries tell which entries can be nearest to
any of its points; mostly few remain, and if one does, the block's sum counts without
looking at its points. The other points are compared with the entries that remain, in
exact arithmetic. Rounds move no vectors between machines, only sums per entry.

Defined results for unusual rows: vectors that are null, or have a component that is null,
infinite or not a number, are left out; repeated rows count each time; with fewer vectors
than entries, codebooks have an entry per vector; an empty table gives an empty result.
Vectors of different lengths, and components of 2 ** 18 or more, raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.components import cut_lineage

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Points in a block.
BLOCK = 64
#: Bits of a place on the Hilbert curve.
CURVE_BITS = 62


def whole_components(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    floats = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    found = np.floor(SCALE * floats)
    if np.abs(found).max(initial=0) >= 1 << 28:
        raise ValueError("components of 2 ** 18 or more are too large for exact distances")
    return found.astype(np.int64)


def hilbert_places(points: np.ndarray) -> np.ndarray:
    """How far along a Hilbert curve through their bounding box the points lie, each axis in a few steps."""
    axes = min(points.shape[1], CURVE_BITS)
    bits = CURVE_BITS // axes
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    x = list(((points - low) * ((1 << bits) - 1) // span).T[:axes])
    # From the coarsest bit down, each cell's own curve is turned and mirrored back into the standard one.
    for bit in range(bits - 1, 0, -1):
        rest = (1 << bit) - 1
        for k in range(axes):
            upper = (x[k] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[k]) & rest)
            x[0] = np.where(upper, x[0] ^ rest, x[0] ^ swap)
            x[k] = x[k] ^ swap if k else x[0]
    for k in range(1, axes):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis ^ turn) >> bit & 1
    return place


def flat_blocks(points: np.ndarray) -> dict[str, np.ndarray]:
    """One part of some vectors in blocks: their order, the points in it, and each block's box and sum."""
    order = np.argsort(hilbert_places(points), kind="stable")
    own = points[order]
    first = np.arange(0, len(own), BLOCK)
    return {
        "order": order, "points": own, "low": np.minimum.reduceat(own, first), "high": np.maximum.reduceat(own, first),
        "sum": np.add.reduceat(own, first),
    }


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box and entry, whether the entry can be nearest to a point of the box."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1)[:, None]


class Codebook:
    """The entries of one part, ready to be compared with blocks."""

    def __init__(self, entries: np.ndarray, largest: int):
        self.entries = entries
        most = 4 * max(largest, int(np.abs(entries).max(initial=0))) ** 2 * entries.shape[1]
        # Whole numbers below 2 ** 53 are exact as doubles, which multiply faster.
        self.exact = entries.astype(np.float64) if most < 1 << 53 else entries
        self.squares = (self.exact**2).sum(axis=1)

    def nearest(self, points: np.ndarray, some: np.ndarray) -> np.ndarray:
        """Which of some entries is nearest to each point; of equally near ones the first."""
        distance = self.squares[some] - 2 * (points.astype(self.exact.dtype) @ self.exact[some].T)
        return some[distance.argmin(axis=1)]


def _blocks(row: dict, part: int, dims: int) -> dict[str, np.ndarray]:
    width = dims // PARTS
    found = {name: np.frombuffer(row[name][part], "<i4").astype(np.int64) for name in ("order", "points", "low", "high")}
    found["sum"] = np.frombuffer(row["sum"][part], "<i8")
    return {name: x if name == "order" else x.reshape(-1, width) for name, x in found.items()}


def entry_sums(blocks: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points have each entry as their nearest one, and their sums."""
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    book = Codebook(entries, int(np.abs(blocks["points"]).max(initial=0)))
    for k, possible in enumerate(shortlists(blocks["low"], blocks["high"], entries)):
        some, points = np.flatnonzero(possible), blocks["points"][k * BLOCK : (k + 1) * BLOCK]
        if len(some) == 1:
            counts[some] += len(points)
            sums[some] += blocks["sum"][k]
        else:
            code = book.nearest(points, some)
            counts += np.bincount(code, minlength=len(entries))
            np.add.at(sums, code, points)
    return counts, sums


def codes(blocks: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest entry and the squared distance to it, in the vectors' own order."""
    book = Codebook(entries, int(np.abs(blocks["points"]).max(initial=0)))
    possible = shortlists(blocks["low"], blocks["high"], entries)
    code = np.concatenate([
        book.nearest(blocks["points"][k * BLOCK : (k + 1) * BLOCK], np.flatnonzero(own)) for k, own in enumerate(possible)
    ])
    error = ((blocks["points"] - entries[code]) ** 2).sum(axis=1)
    found = np.empty((2, len(code)), np.int64)
    found[:, blocks["order"]] = code, error
    return found[0], found[1]


def learn(stored: DataFrame, books: list[np.ndarray], dims: int, rounds: int) -> list[np.ndarray]:
    """The codebooks after some rounds; each replaces entries by the means of the points nearest to them, rounded down."""
    width = dims // PARTS
    for _ in range(rounds):

        def summed(parts: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            counts, sums = [np.zeros(len(b), np.int64) for b in books], [np.zeros(b.shape, np.int64) for b in books]
            for part in parts:
                for row in part.to_pylist():
                    for p, entries in enumerate(books):
                        more = entry_sums(_blocks(row, p, dims), entries)
                        counts[p] += more[0]
                        sums[p] += more[1]
            for p, (count, total) in enumerate(zip(counts, sums, strict=True)):
                used = np.flatnonzero(count)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(used), p)), "entry": pa.array(used), "points": pa.array(count[used]),
                    "sums": pa.array(list(total[used]), pa.list_(pa.int64())),
                })

        totals = stored.mapInArrow(summed, "part long, entry long, points long, sums array<long>").groupBy("part", "entry").agg(
            F.sum("points").alias("points"), F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width)]).alias("sums")
        )
        books = [entries.copy() for entries in books]
        for row in totals.collect():
            books[row.part][row.entry] = np.array(row.sums) // row.points
    return books


def encode(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, list[np.ndarray]]:
    """(id, label, code, error) for each usable vector, and the codebooks.

    `code` has two hex digits per part, and `error` is the squared distance from the entries, in whole components.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so there are at most 256 entries")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    types = {field.name: field.dataType.simpleString() for field in kept.schema}
    schema = f"`{id_col}` {types['id']}, `{label_col}` {types['label']}, code string, error long"
    shortest, dims = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not dims:
        return vectors.sparkSession.createDataFrame([], schema), []
    if shortest != dims or dims % PARTS:
        raise ValueError(f"vectors need the same length, a multiple of {PARTS}; found {shortest} to {dims}")
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = np.split(whole_components(first, dims), PARTS, axis=1)

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if len(part):
                found = [flat_blocks(own) for own in np.split(whole_components(part["vector"], dims), PARTS, axis=1)]
                row = {name: [x[name].astype("<i8" if name == "sum" else "<i4").tobytes() for x in found] for name in found[0]}
                columns = {name: pa.array([x], pa.list_(pa.binary())) for name, x in row.items()}
                for name in ("id", "label"):
                    columns[name] = pa.ListArray.from_arrays([0, len(part)], part[name])
                yield pa.RecordBatch.from_pydict(columns)

    binaries = ", ".join(f"{name} array<binary>" for name in ("order", "points", "low", "high", "sum"))
    stored = cut_lineage(kept.mapInArrow(packed, f"{binaries}, id array<{types['id']}>, label array<{types['label']}>"))
    books = learn(stored, books, dims, rounds)

    def coded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, labels = part["id"], part["label"]
            for k, row in enumerate(part.select(["order", "points", "low", "high", "sum"]).to_pylist()):
                found = [codes(_blocks(row, p, dims), entries) for p, entries in enumerate(books)]
                code = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                text = code.tobytes().hex()
                yield pa.RecordBatch.from_arrays([
                    ids[k].values, labels[k].values, pa.array([text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)], pa.string()),
                    pa.array(sum(e for _, e in found)),
                ], [id_col, label_col, "code", "error"])

    return stored.mapInArrow(coded, schema), books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """A hash of all entries' components, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for entries in books for x in entries.ravel().tolist()).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings, with their errors and those of their labels."""
    found, books = encode(spark.read.parquet(f"{base}/embeddings.parquet"))
    labels = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
