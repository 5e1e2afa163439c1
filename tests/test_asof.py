"""The bucketed as-of join against a brute-force pairs-then-max version."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetledger.operators.asof import latest_before


def brute_force(probes, events):
    best = {}
    for pid, key, t in probes:
        cands = [(et, eid) for k, et, eid in events if k == key and key is not None and t is not None and et < t]
        best[pid] = max(cands) if cands else None
    return best


def run_case(spark, probes, events, unit):
    p = spark.createDataFrame(probes, "pid long, key long, t timestamp_ntz")
    e = spark.createDataFrame(events, "key long, et timestamp_ntz, eid long")
    got = latest_before(p, e, "key", "t", ["et", "eid"], bucket_unit=unit).select(
        "pid", F.col("match.et").alias("et"), F.col("match.eid").alias("eid")
    )
    return {r.pid: (None if r.et is None else (r.et, r.eid)) for r in got.collect()}


def test_matches_brute_force_with_hot_key_ties_and_nulls(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 8, 1)
    events, probes = [], []
    for i in range(600):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 30)  # key 1 is hot
        t = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        events.append((key, t, i))
        if rng.random() < 0.1:
            events.append((key, t, i + 10_000))  # same instant, larger tie-break wins
    for i in range(300):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 35)
        t = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        if rng.random() < 0.15:
            t = rng.choice(events)[1]  # probe at the same instant as an event
        probes.append((i, key, t))
    probes += [(1000, None, base), (1001, 3, None)]
    events += [(None, base, 99_999), (3, None, 99_998)]
    want = brute_force(probes, [(k, t, e) for k, t, e in events if k is not None and t is not None])
    for unit in ("hour", "day", "minute"):
        assert run_case(spark, probes, events, unit) == want


def test_no_events(spark):
    probes = [(1, 1, dt.datetime(2025, 1, 1))]
    assert run_case(spark, probes, [(2, dt.datetime(2024, 1, 1), 1)], "hour") == {1: None}


def test_hot_key_is_spread_over_tasks(spark):
    base = dt.datetime(2025, 8, 1)
    probes = [(i, 1, base + dt.timedelta(minutes=7 * i)) for i in range(1000)]
    events = [(1, base + dt.timedelta(minutes=7 * i - 3), i) for i in range(1000)]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = spark.createDataFrame(probes, "pid long, key long, t timestamp_ntz")
        e = spark.createDataFrame(events, "key long, et timestamp_ntz, eid long")
        out = latest_before(p, e, "key", "t", ["et", "eid"]).withColumn("task", F.spark_partition_id())
        per_task = {r.task: r.n for r in out.groupBy("task").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(per_task.values()) == 1000
    assert len(per_task) > 1 and max(per_task.values()) < 1000
