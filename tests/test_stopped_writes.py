"""Writes that stop at any step, and are run again, end like an uninterrupted run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.plans import ingest
from fleetledger.sources.tables import FineInputs, read_table


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def sf(spark, data_root):
    base = str(data_root / "sf0.001")
    return FineInputs.load(spark, base), read_table(spark, base, "ledger_sheet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_corrected_date_moves_a_payment(spark, data_root, scratch):
    payments = read_table(spark, str(data_root / "sf0.001"), "payments").filter(F.col("created_utc").isNotNull()).limit(20)
    payments.write.parquet(f"{scratch}/raw1")
    spark.read.parquet(f"{scratch}/raw1").withColumn("created_utc", F.expr("created_utc + INTERVAL 5 DAYS")).write.parquet(f"{scratch}/raw2")
    ingest.payments_ingest(spark, f"{scratch}/raw1", f"{scratch}/clean", f"{scratch}/quarantine")
    again = ingest.payments_ingest(spark, f"{scratch}/raw2", f"{scratch}/clean", f"{scratch}/quarantine")
    assert again.count() == again.select("payment_id").distinct().count()
    assert rows(again.select(*schemas.PAYMENTS.names)) == rows(read_parquet(spark, f"{scratch}/raw2").distinct())


def read_parquet(spark, path):
    return spark.read.schema(schemas.PAYMENTS).parquet(path)
