"""Warehouse extracts over JDBC, read in parallel.

A JDBC read without partitioning options runs as one task on one connection.
``read_jdbc_partitioned`` splits the read on a numeric or time column into
``num_partitions`` ranges, so each executor pulls its own slice and the filter
columns can still be pruned on the database side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query) split into
    ``num_partitions`` ranges of ``partition_column``. The bounds only set the
    range widths; rows outside them are still read, by the first and last slice."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
