"""Raw-to-clean loads of payments and rides, partitioned by business date.

Each load reads with the declared schema, keeps every id once (repeated rows are
exact copies), sends rows that cannot be dated or matched to a quarantine table
and writes the rest partitioned by ``business_date``. A load replaces the whole
content of both outputs (see ``sources.dated``): a row whose date was corrected
moves, and a load that stops changes nothing.

Layout: rows are range-partitioned by (business_date, id) before writing. That
single shuffle also serves the de-duplication (copies are equal in every column,
so they meet in one partition), keeps each task to a few dates, and splits a
large date over several tasks instead of sending it to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger import schemas
from fleetledger.functions import dates
from fleetledger.session import run_folder
from fleetledger.sources.dated import DatedTable
from fleetledger.sources.tables import table_path


def _clean_and_quarantine(raw: DataFrame, id_col: str, usable: Column) -> tuple[DataFrame, DataFrame]:
    dated = raw.withColumn("business_date", dates.business_date("created_utc"))
    clean = dated.filter(usable).repartitionByRange("business_date", id_col).distinct()
    quarantine = dated.filter(~usable).distinct()
    return clean, quarantine


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DatedTable:
    full = T.StructType([*schema.fields, T.StructField("business_date", T.DateType(), True)])
    return DatedTable(spark, path, full, "business_date")


def _load(spark: SparkSession, schema: T.StructType, clean: DataFrame, path: str, quarantine: DataFrame, quarantine_path: str) -> DataFrame:
    _table(spark, quarantine_path, schema).replace(quarantine, whole=True)
    table = _table(spark, path, schema)
    table.replace(clean, whole=True)
    return table.read()


def payments_ingest(spark: SparkSession, raw_path: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Load payments: distinct payments with a time go to ``out_path`` by business
    date; rows with a NULL ``created_utc`` go to ``quarantine_path``. Returns the
    clean table as stored."""
    raw = spark.read.schema(schemas.PAYMENTS).parquet(raw_path)
    clean, quarantine = _clean_and_quarantine(raw, "payment_id", F.col("created_utc").isNotNull())
    return _load(spark, schemas.PAYMENTS, clean, out_path, quarantine, quarantine_path)


def rides_ingest(spark: SparkSession, raw_path: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Load rides: distinct rides with an account and a time go to ``out_path`` by
    business date (city kept as stored); the others go to ``quarantine_path``."""
    raw = spark.read.schema(schemas.RIDES).parquet(raw_path)
    usable = F.col("created_utc").isNotNull() & F.col("account_id").isNotNull()
    clean, quarantine = _clean_and_quarantine(raw, "order_id", usable)
    return _load(spark, schemas.RIDES, clean, out_path, quarantine, quarantine_path)


def read_quarantine(spark: SparkSession, path: str, table: str) -> DataFrame:
    return _table(spark, path, schemas.TABLES[table]).read()


def run_payments_ingest(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    root = out_path or run_folder(spark, "payments-clean")
    return payments_ingest(spark, table_path(base, "payments"), f"{root}/table", f"{root}/quarantine")


def run_rides_ingest(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    root = out_path or run_folder(spark, "rides-clean")
    return rides_ingest(spark, table_path(base, "rides"), f"{root}/table", f"{root}/quarantine")
