"""Warehouse tables as declared-schema DataFrames.

Every table lives at ``<base>/<name>.parquet`` (a file or a folder of files). The
schema is declared, never inferred, so pruning and pushdown reach the scan and a
drifted column fails loudly.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.sources.dated import read_if_present


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema.

    Tables without a declared schema (for instance the raw ledger sheet, whose
    header is part of the data) are read with the schema stored in the files.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def saved_table(spark: SparkSession, location: str) -> DataFrame | None:
    """The table that :func:`save_table` has completed at ``location``, else ``None``."""
    first = read_if_present(spark, f"{location}/saved", "folder string").agg(F.min("folder")).first()[0]
    return spark.read.parquet(f"{location}/{first}") if first else None


def save_table(rows: DataFrame, location: str) -> DataFrame:
    """Save ``rows`` in a new folder of ``location``, then name that folder as the saved
    table. A save that stops before leaves a folder that nobody reads. Returns the table as stored."""
    spark = rows.sparkSession
    folder = f"rows-{uuid.uuid4().hex}"
    rows.write.parquet(f"{location}/{folder}")
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{location}/saved")
    return spark.read.parquet(f"{location}/{folder}")


@dataclass(frozen=True)
class FineInputs:
    """Everything the fine report reads."""

    payments: DataFrame
    rides: DataFrame
    orgs: DataFrame
    currency: DataFrame
    country: DataFrame
    locations: DataFrame
    vendor_docs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "FineInputs":
        return cls(**{name: read_table(spark, base, name) for name in cls.__dataclass_fields__})


@dataclass(frozen=True)
class PartnerInputs:
    """Everything the partner digest reads."""

    oper_metrics: DataFrame
    minute_pass: DataFrame
    recipients: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "PartnerInputs":
        return cls(**{name: read_table(spark, base, name) for name in cls.__dataclass_fields__})
