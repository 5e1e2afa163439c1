"""Dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key of a table whose rows with equal ``keys`` are exact copies.

    Planned as a hash aggregate over all projected columns, which is cheaper than
    the sort-based aggregate ``dropDuplicates`` needs for text columns.
    """
    return df.distinct()
