"""Rider retention: how many accounts that started in a week still ride in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions import dates
from fleetledger.sources.tables import read_table


def rider_retention(rides: DataFrame) -> DataFrame:
    """Per first week (its Monday) and number of weeks since: the accounts that first rode
    then, and those that rode in the later week, up to the last week with any ride.

    Rides are reduced to one row per account and week before anything else, map-side, so
    busy accounts and repeated rows do not weigh on the rest."""
    timed = rides.filter(F.col("account_id").isNotNull() & F.col("created_utc").isNotNull())
    week = F.to_date(F.date_trunc("week", dates.business_date("created_utc")))
    weeks = timed.select("account_id", week.alias("week")).distinct()
    # An account has a row per week at most, so its weeks are a short list.
    accounts = weeks.groupBy("account_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = accounts.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.filter("week = cohort_week").select("cohort_week", F.col("active").alias("riders"))
    last = weeks.agg(F.max("week")).first()[0]
    grid = cohorts.select("cohort_week", "riders", F.explode(F.sequence("cohort_week", F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"), "riders",
        F.coalesce("active", F.lit(0)).alias("active"),
    ).withColumn("retention", F.col("active") / F.col("riders"))


def run_rider_retention(spark: SparkSession, base: str) -> DataFrame:
    return rider_retention(read_table(spark, base, "rides"))
