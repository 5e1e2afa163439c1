"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are near
copies. Comparing all pairs is out of the question, and so is listing the pairs of a
large group of copies. Instead each fingerprint enters hash tables, one per segment of
its bits, under every value within a small Hamming ball of that segment (the other
segments unchanged). Two fingerprints at most twice the ball's radius apart always
share such an entry, half-way between them. An entry's fingerprints are then linked to
its smallest one, after a check of the complete distance: a link per fingerprint and
entry, however large the group.

Defined results for unusual rows: a null text counts as an empty one; texts without a
word have fingerprint zero and so are one group; repeated ids with equal texts are one
node; rows with a null id get a fingerprint and the component of their texts' group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetledger.llm.components import connected_components, cut_lineage
from fleetledger.llm.text import read_documents

BITS = 64
#: Bits of a segment: one hash table each.
SEGMENT = 16


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer.

    Words are lower-cased (A-Z) and joined to shingles; a bit is set if it is set in
    more than half of the shingles' hashes. Repeated shingles count each time.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = np.array([xxh64_intdigest(b" ".join(words), 42)], "<u8")
    else:
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(42)), "<u8", len(words) - shingle + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(
    documents: DataFrame, *, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """(doc_id, fingerprint) and the `keep` columns, with the fingerprint as a long, one row per document."""

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            *others, texts = part.columns
            found = [simhash(text.as_py() or b"", shingle) for text in texts]
            yield pa.RecordBatch.from_arrays([*others, pa.array(found, pa.int64())], [*part.schema.names[:-1], "fingerprint"])

    read = documents.select(F.col(id_col).cast("long").alias("doc_id"), *keep, F.col(text_col).cast("binary").alias("text"))
    return read.mapInArrow(hashed, StructType([*read.schema.fields[:-1], StructField("fingerprint", LongType())]))


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (u, v) that connect all fingerprints (column `fingerprint`) at most `max_bits` apart.

    `max_bits` is even: the balls around both fingerprints have half that radius, 0 or 1.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if max_bits == 0:
        return distinct.where("false").select(F.col("fingerprint").alias("u"), F.col("fingerprint").alias("v"))
    balls = ", ".join(
        f"transform(sequence({first}, {first + SEGMENT - 1}), bit -> fingerprint ^ shiftleft(1L, bit))"
        for first in range(0, BITS, SEGMENT)
    )
    # An entry has at most 65 fingerprints, and both uses below read one shuffle.
    entries = distinct.select(
        "fingerprint", F.explode(F.expr(f"concat(array(fingerprint), {balls})")).alias("entry")
    ).repartition("entry")
    shared = (
        entries.groupBy("entry")
        .agg(F.min("fingerprint").alias("v"), F.max("fingerprint").alias("last"))
        .where("v != last")
        .select("entry", "v")
    )
    return (
        entries.join(shared, "entry")
        .where("fingerprint != v")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("v"))) <= max_bits)
        .select(F.col("fingerprint").alias("u"), "v")
        .distinct()
    )


def groups(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Distinct fingerprints with their own columns and `component`, the group of near duplicates they are in."""
    components = connected_components(links(distinct, max_bits)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("linked")
    )
    return distinct.join(components, "fingerprint", "left").select(
        *distinct.columns, F.coalesce("linked", "fingerprint").alias("component")
    )


def near_duplicates(
    documents: DataFrame, *, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id): 16 hex digits, and the smallest id reachable over links.

    Only distinct fingerprints take part in the search and the components, so exact
    copies cost nothing there.
    """
    found = cut_lineage(fingerprints(documents, shingle=shingle, id_col=id_col, text_col=text_col))
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = groups(distinct, max_bits)
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = members.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint").select(
        F.col("doc_id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups all documents by three-word shingle fingerprints at most two bits apart."""
    return near_duplicates(read_documents(spark, base))
