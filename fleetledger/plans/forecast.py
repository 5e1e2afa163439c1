"""Forecast of partner vendors' paid rides, so that partners can plan their fleet.

A vendor's expected rides are its mean per day times a factor for the weekday. Single
vendors have too few rides to show a weekly pattern of their own, so the factors come
from all of them, and are drawn towards 1 as far as they could be chance.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions import dates
from fleetledger.sources.tables import PartnerInputs

#: Days forecast, and days whose forecast is set against what happened.
AHEAD = BACK = 7


def weekday_factors(by_day: DataFrame, first: datetime.date, end: datetime.date) -> DataFrame:
    """``weekday`` and ``factor``, from rides per vendor and day in ``[first, end)``.

    A weekday's mean deviates by chance too. The share of the deviations that chance
    explains is taken off them."""
    calendar = dates.date_range_frame(by_day.sparkSession, first, end, "dt")
    totals = by_day.groupBy("dt").agg(F.sum("rides").alias("rides"))
    days = calendar.join(totals, "dt", "left").select(F.weekday("dt").alias("weekday"), F.coalesce("rides", F.lit(0)).alias("rides"))
    means = days.groupBy("weekday").agg(F.avg("rides").alias("mean"), (F.coalesce(F.var_samp("rides"), F.lit(0.0)) / F.count("rides")).alias("noise"))
    level, spread, noise = means.agg(F.avg("mean"), F.coalesce(F.var_pop("mean"), F.lit(0.0)), F.avg("noise")).first()
    real = max(0.0, 1 - noise / spread) if spread else 0.0
    return means.select("weekday", (1 + real * (F.col("mean") / F.lit(level or 1.0) - 1)).alias("factor"))


def expected_rides(by_day: DataFrame, first: datetime.date, end: datetime.date, days: int) -> DataFrame:
    """VendorId, dt and ``forecast`` for ``days`` days from ``end`` on, from the rides before it."""
    known = by_day.filter(F.col("dt") < F.lit(end))
    means = known.groupBy("VendorId").agg((F.sum("rides") / max((end - first).days, 1)).alias("mean"))
    coming = dates.date_range_frame(by_day.sparkSession, end, end + datetime.timedelta(days=days), "dt")
    factors = coming.withColumn("weekday", F.weekday("dt")).join(weekday_factors(known, first, end), "weekday", "left")
    plan = factors.agg(F.collect_list(F.struct("dt", F.coalesce("factor", F.lit(1.0)).alias("factor"))).alias("plan")).first()["plan"]
    steps = F.array(*[F.struct(F.lit(day.dt).alias("dt"), F.lit(day.factor).alias("factor")) for day in plan])
    return means.select("VendorId", "mean", F.inline(steps)).select("VendorId", "dt", F.greatest(F.col("mean") * F.col("factor"), F.lit(0.0)).alias("forecast"))


def vendor_ride_forecast(oper_metrics: DataFrame) -> DataFrame:
    """Per vendor, the coming week's expected rides, and last week's forecast next to the
    actual rides. Last week's forecast uses nothing that was not known before that week."""
    ends = oper_metrics.agg(F.min("dt"), F.max("dt")).first()
    if ends[1] is None:
        return oper_metrics.sparkSession.createDataFrame([], "VendorId string, dt date, actual bigint, forecast double")
    first, tomorrow = ends[0], dates.next_day(ends[1])
    week_ago = tomorrow - datetime.timedelta(days=BACK)
    rides = oper_metrics.filter(F.col("VendorId").isNotNull())
    by_day = rides.groupBy("VendorId", "dt").agg(F.coalesce(F.sum("PaidRides"), F.lit(0)).alias("rides"))
    forecast = expected_rides(by_day, first, week_ago, BACK).unionByName(expected_rides(by_day, first, tomorrow, AHEAD))
    span = F.explode(F.sequence(F.lit(week_ago), F.lit(tomorrow + datetime.timedelta(days=AHEAD - 1)), F.expr("INTERVAL 1 DAY")))
    wanted = by_day.select("VendorId").distinct().select("VendorId", span.alias("dt"))
    found = wanted.join(forecast, ["VendorId", "dt"], "left").join(by_day, ["VendorId", "dt"], "left")
    actual = F.when(F.col("dt") < F.lit(tomorrow), F.coalesce("rides", F.lit(0))).cast("bigint")
    return found.select("VendorId", "dt", actual.alias("actual"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))


def run_vendor_ride_forecast(spark: SparkSession, base: str) -> DataFrame:
    return vendor_ride_forecast(PartnerInputs.load(spark, base).oper_metrics)
