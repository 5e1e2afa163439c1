"""Placement of documents on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table.
The shards take turns, each claiming its first free slot, until the table is full,
so their slot counts differ by one at most. A key hashes to a slot and goes to the
slot's shard. Adding or removing a shard moves little more than that shard's share
of the keys, unlike hash-modulo-shards.

Defined results for unusual rows: equal keys, and so repeated rows, share a shard;
null keys share one too; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.text import read_documents

#: Slots of the table: a prime, at least a hundred times the number of shards.
TABLE_SIZE = 65_537


def claim_slots(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claims it.

    The table's size is a parameter, so this runs once in plain Python.
    """
    if not shards or len(set(shards)) != len(shards) or table_size < len(shards):
        raise ValueError("shards must be distinct, and no more than the table's slots")
    if any(table_size % k == 0 for k in range(2, int(table_size**0.5) + 1)):
        raise ValueError("the table size must be a prime: other sizes leave slots that a shard never tries")
    position, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        position.append(int.from_bytes(digest[:8], "big") % table_size)
        step.append(int.from_bytes(digest[8:], "big") % (table_size - 1) + 1)
    owner = [-1] * table_size
    for turn in range(table_size):
        shard = turn % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + step[shard]) % table_size
        owner[position[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """The table as rows (slot, shard); it has `table_size` rows whatever the data."""
    owners = ",".join(map(str, claim_slots(shards, table_size)))
    names = F.array(*[F.lit(name) for name in shards])
    slots = spark.range(1, numPartitions=1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    return slots.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def assign_shards(
    rows: DataFrame, shards: Sequence[str], *, key_col: str = "doc_id", table_size: int = TABLE_SIZE
) -> DataFrame:
    """(key, slot, shard) for each row. Only the key column is read, and nothing is shuffled:
    the broadcast side is the fixed-size lookup table."""
    keys = rows.select(F.col(key_col).alias("key")).withColumn(
        "slot", F.pmod(F.xxhash64("key"), F.lit(table_size)).cast("int")
    )
    placed = keys.join(F.broadcast(lookup_table(rows.sparkSession, shards, table_size)), "slot")
    return placed.select(F.col("key").alias(key_col), "slot", "shard")


def run_sharding(spark: SparkSession, base: str, n_shards: int = 64) -> DataFrame:
    """Places every document on one of `n_shards` shards."""
    shards = [f"shard-{k:05d}" for k in range(n_shards)]
    return assign_shards(read_documents(spark, base), shards)
