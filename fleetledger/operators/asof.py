"""Backward as-of join: for each probe row, the latest earlier event of the same key.

Spark has no as-of join, and the literal form (equi-join on the key, then
``event_time < probe_time``, then rank) produces every probe x earlier-event pair,
which explodes for busy keys. This operator produces one row per probe and never
emits pairs.

It also never sends one key to one task. A single account may hold a third of all
rows, so the work is split by **(key, time bucket)**:

1. *In-bucket match.* Probes and the events of the same (key, bucket) are unioned
   and sorted by time within that (key, bucket); a running ``max`` of the event
   struct gives, at each probe, the latest event so far. Probes sort before events
   at equal times, which makes the match strictly earlier.
2. *Carry from earlier buckets.* Events are pre-aggregated to their latest per
   (key, bucket) with a map-side partial aggregate. A running ``max`` over those
   summaries, per key and ordered by bucket, gives the latest event of any earlier
   bucket. That window holds one row per bucket of a key, not one per event. Only the
   summaries are cut to the probe keys, so no join sees a key's single events.
3. The match is the greater of the two.

The event struct orders by its fields in order, so passing
``[time, tie_break, ...payload]`` picks the latest time and, among equal times,
the largest tie-break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_asof_bucket"
_TIME = "_asof_time"
_TAG = "_asof_tag"
_EVENT = "_asof_event"
_BEST = "_asof_best"
_PRIOR = "_asof_prior"
_IN = "_asof_in_bucket"


def time_bucket(ts: Column, unit: str) -> Column:
    return F.date_trunc(unit, ts)


def latest_before(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_fields: list[str],
    match: str = "match",
    bucket_unit: str = "hour",
) -> DataFrame:
    """Add a struct column ``match`` to every probe row: the event with the same
    ``key`` whose ``event_fields[0]`` (its time) is strictly before ``probe_time``,
    and which is greatest by ``event_fields`` in order. NULL when there is none.

    Probes with a NULL key or time get a NULL match; events with a NULL key or
    time are never matched. ``events`` must carry ``key`` and ``event_fields``.
    """
    event_time = event_fields[0]
    ev = events.filter(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key),
        F.col(event_time).alias(_TIME),
        time_bucket(F.col(event_time), bucket_unit).alias(_BUCKET),
        F.struct(*[F.col(c) for c in event_fields]).alias(_EVENT),
    )

    pr = probes.withColumns(
        {
            _TIME: F.col(probe_time),
            _BUCKET: time_bucket(F.col(probe_time), bucket_unit),
            _TAG: F.lit(0),
        }
    )
    probe_buckets = pr.select(key, _BUCKET).filter(F.col(key).isNotNull() & F.col(_BUCKET).isNotNull()).distinct()

    # 1. latest event inside the probe's own (key, bucket), strictly earlier
    same_bucket = ev.join(probe_buckets, [key, _BUCKET], "left_semi").withColumn(_TAG, F.lit(1))
    ordered = Window.partitionBy(key, _BUCKET).orderBy(_TIME, _TAG).rowsBetween(Window.unboundedPreceding, 0)
    in_bucket = (
        pr.unionByName(same_bucket, allowMissingColumns=True)
        .withColumn(_IN, F.max(_EVENT).over(ordered))
        .filter(F.col(_TAG) == 0)
        .drop(_EVENT)
    )

    # 2. latest event of any earlier bucket of the key. The events are summed up per
    # (key, bucket) before they meet the probe keys: grouped by the key alone, a busy
    # key's events would all go to one task.
    probe_keys = probe_buckets.select(key).distinct()
    summaries = (
        ev.groupBy(key, _BUCKET)
        .agg(F.max(_EVENT).alias(_BEST))
        .join(probe_keys, key, "left_semi")
        .withColumn(_TAG, F.lit(1))
    )
    by_bucket = Window.partitionBy(key).orderBy(_BUCKET, _TAG).rowsBetween(Window.unboundedPreceding, 0)
    prior = (
        probe_buckets.withColumn(_TAG, F.lit(0))
        .unionByName(summaries, allowMissingColumns=True)
        .withColumn(_PRIOR, F.max(_BEST).over(by_bucket))
        .filter(F.col(_TAG) == 0)
        .select(key, _BUCKET, _PRIOR)
    )

    # 3. the greater of the two
    return (
        in_bucket.join(prior, [key, _BUCKET], "left")
        .withColumn(match, F.greatest(F.col(_IN), F.col(_PRIOR)))
        .drop(_IN, _PRIOR, _BUCKET, _TIME, _TAG)
    )
