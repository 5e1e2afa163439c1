"""Type profiles of the fact tables, for choosing compact storage types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators.profile import integer_profile, narrow, narrow_types
from fleetledger.session import run_folder
from fleetledger.sources.tables import read_table

FACT_TABLES = ["payments", "rides", "oper_metrics", "app_links"]
#: The tables large enough for narrower types to pay.
LARGE_TABLES = [*FACT_TABLES, "lineitem", "events"]


def numeric_type_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """For each integer column of each table, the narrowest integer type that
    holds all its values. One aggregate pass per table."""
    parts = [integer_profile(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def integer_columns() -> dict[str, list[str]]:
    """The integer columns of each fact table, from the declared schemas."""
    return {t: [c for c, kind in columns.items() if kind != "double"] for t, columns in numeric_columns(FACT_TABLES).items()}


def numeric_columns(tables: list[str]) -> dict[str, dict[str, str]]:
    """The integer and double columns of some tables with their types, from the declared schemas."""
    kinds = ("tinyint", "smallint", "int", "bigint", "double")
    return {
        t: {f.name: kind for f in schemas.TABLES[t].fields if (kind := f.dataType.simpleString()) in kinds} for t in tables
    }


def narrow_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Rewrite a table at ``path`` with narrow types, and report it: per integer or double
    column its stored and its narrow type, and the rows and NULLs of the written table."""
    profile = narrow_types(df)
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name in profile}
    narrow(df, profile).write.parquet(path)
    written = df.sparkSession.read.parquet(path)
    counts = written.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in profile])
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(stored[c]).alias("stored_type"), F.lit(kind).alias("narrow_type"), F.col(c).alias("nulls"))
        for c, kind in profile.items()
    ]
    return counts.select("rows", F.inline(F.array(*columns))).select(
        F.lit(name).alias("table_name"), "column_name", "stored_type", "narrow_type", "rows", "nulls"
    )


def run_narrow_tables(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Rewrites every large table under ``out_path`` (default: a new folder of the checkpoint root)."""
    root = out_path or run_folder(spark, "narrow")
    return reduce(DataFrame.unionByName, [narrow_table(read_table(spark, base, t), t, f"{root}/{t}.parquet") for t in LARGE_TABLES])


def run_numeric_type_profile(spark: SparkSession, base: str) -> DataFrame:
    return numeric_type_profile({t: read_table(spark, base, t) for t in FACT_TABLES})
