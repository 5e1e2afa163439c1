"""Approximate distinct counts for dashboards over long ranges.

Each group keeps a HyperLogLog sketch, and sketches are merged map-side, so no group's
distinct values are ever gathered in one place. With 2^14 registers the estimates of
small groups are exact but for rounding, and those of large ones well inside 10%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions import dates
from fleetledger.plans.fines import fines_in_range
from fleetledger.sources.tables import read_table

#: Binary logarithm of a sketch's registers.
SKETCH_BITS = 14


def _distinct_estimate(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS))).cast("double")


def fine_users_approx(payments: DataFrame, ds=None, de=None, fold: str = "ascii") -> DataFrame:
    """Estimated distinct fined accounts per business date and vendor key."""
    return (
        fines_in_range(payments, ds, de, fold, columns=["account_id", "vendor_key"])
        .groupBy("business_date", "vendor_key")
        .agg(_distinct_estimate("account_id").alias("accounts_est"))
    )


def daily_riders_approx(rides: DataFrame) -> DataFrame:
    """Estimated distinct riding accounts per business date and city (NULL city
    is a group); repeated rows change nothing."""
    return (
        rides.filter(F.col("created_utc").isNotNull())
        .groupBy(dates.business_date("created_utc").alias("business_date"), "city_id")
        .agg(_distinct_estimate("account_id").alias("riders_est"))
    )


def run_fine_users_approx(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_users_approx(read_table(spark, base, "payments"), ds, de)


def run_daily_riders_approx(spark: SparkSession, base: str) -> DataFrame:
    return daily_riders_approx(read_table(spark, base, "rides"))
