"""Ingest laws: clean plus quarantine is exactly the distinct rows, and a rerun
replaces partitions instead of appending."""

from pyspark.sql import functions as F

from fleetledger.plans import ingest
from fleetledger.sources.tables import read_table, table_path


def test_payments_ingest_laws(spark, data_root, scratch):
    base = str(data_root / "odd")
    raw = read_table(spark, base, "payments")
    out, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    first = ingest.payments_ingest(spark, table_path(base, "payments"), out, quarantine)
    n = first.count()
    q = ingest.read_quarantine(spark, quarantine, "payments")
    n_q = q.count()
    assert n + n_q == raw.distinct().count()
    assert q.filter(F.col("created_utc").isNotNull()).count() == 0
    assert n == first.select("payment_id").distinct().count()
    again = ingest.payments_ingest(spark, table_path(base, "payments"), out, quarantine)
    assert again.count() == n
    assert ingest.read_quarantine(spark, quarantine, "payments").count() == n_q


def test_rides_ingest_laws(spark, data_root, scratch):
    base = str(data_root / "odd")
    raw = read_table(spark, base, "rides")
    out, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    clean = ingest.rides_ingest(spark, table_path(base, "rides"), out, quarantine)
    n = clean.count()
    q = ingest.read_quarantine(spark, quarantine, "rides")
    assert n + q.count() == raw.distinct().count()
    assert clean.filter(F.col("account_id").isNull() | F.col("created_utc").isNull()).count() == 0
    assert ingest.rides_ingest(spark, table_path(base, "rides"), out, quarantine).count() == n
