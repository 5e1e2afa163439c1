"""Partner KPIs: fleet and revenue metrics rolled up per day, company and vendor.

Both inputs are aggregated before they are joined, so the join sees one row per
(day, vendor) on each side and cannot fan out. The aggregates use map-side
partial aggregation, which keeps skewed vendors from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.functions import dates, money
from fleetledger.sources.tables import PartnerInputs

KEYS = ["dt", "CompanyName", "VendorId"]
COUNT_MEASURES = ["Total_bikespark", "work", "avail", "ActiveUsers", "PaidRides"]
MONEY_MEASURES = ["GMVRides_RUB", "Cash_RUB", "PaidBonus_RUB", "FreeBonus_RUB"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES
RATIOS = ["rides_by_oper", "rides_by_user", "gmv_by_oper", "avail_by_oper"]
PASS = "GMVMinutePass_RUB"
TOTAL = "GMVTotal_RUB"


def dt_in_range(ds=None, de=None, col: str = "dt") -> Column:
    cond = F.col(col).isNotNull()
    if ds is not None:
        cond = cond & (F.col(col) >= F.lit(dates.as_date(ds)))
    if de is not None:
        cond = cond & (F.col(col) < F.lit(dates.as_date(de)))
    return cond


def measure_sums() -> list[Column]:
    return [money.sum_count(c).alias(c) for c in COUNT_MEASURES] + [
        money.sum_money(c).alias(c) for c in MONEY_MEASURES
    ]


def oper_metrics_rollup(oper_metrics: DataFrame, ds=None, de=None) -> DataFrame:
    """The nine measures summed per dt, company and vendor. NULL keys form their own
    groups, every row counts (repeats included), all-NULL sums are 0."""
    return oper_metrics.filter(dt_in_range(ds, de)).groupBy(*KEYS).agg(*measure_sums())


def minute_pass_by_vendor(minute_pass: DataFrame) -> DataFrame:
    """Minute-pass revenue per non-NULL vendor over the whole input, dates ignored."""
    return (
        minute_pass.filter(F.col("VendorId").isNotNull())
        .groupBy("VendorId")
        .agg(money.sum_money(PASS).alias(PASS))
    )


def minute_pass_by_day(minute_pass: DataFrame, ds=None, de=None) -> DataFrame:
    """Minute-pass revenue per dt and non-NULL vendor."""
    return (
        minute_pass.filter(dt_in_range(ds, de) & F.col("VendorId").isNotNull())
        .groupBy("dt", "VendorId")
        .agg(money.sum_money(PASS).alias(PASS))
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def with_kpis(df: DataFrame) -> DataFrame:
    """Add total revenue and the four ratios (NULL when the divisor is 0)."""
    total = money.money(F.col("GMVRides_RUB") + F.col(PASS))
    return df.withColumn(TOTAL, total).withColumns(
        {
            "rides_by_oper": _ratio(F.col("PaidRides"), F.col("work")),
            "rides_by_user": _ratio(F.col("PaidRides"), F.col("ActiveUsers")),
            "gmv_by_oper": _ratio(F.col(TOTAL), F.col("work")),
            "avail_by_oper": _ratio(F.col("avail"), F.col("work")),
        }
    )


def partner_kpis(oper_metrics: DataFrame, minute_pass: DataFrame, ds=None, de=None) -> DataFrame:
    """Per dt, company and vendor: summed measures, the same day's minute-pass
    revenue of the exactly-equal vendor (0 if none), total revenue and ratios.
    Vendors that only sell passes add no row."""
    rollup = oper_metrics_rollup(oper_metrics, ds, de)
    passes = minute_pass_by_day(minute_pass, ds, de)
    joined = rollup.join(passes, ["dt", "VendorId"], "left").withColumn(
        PASS, money.zero_if_null(PASS)
    )
    return with_kpis(joined).select(*KEYS, *MEASURES, PASS, TOTAL, *RATIOS)


def is_active() -> Column:
    """A vendor row gets a message unless ride and pass revenue are both exactly 0."""
    return (F.col("GMVRides_RUB") != 0) | (F.col(PASS) != 0)


def active_vendors(kpis: DataFrame) -> DataFrame:
    return kpis.select(*KEYS, is_active().alias("active"))


def date_span_label(first: Column, last: Column) -> Column:
    """One date as ISO text, or ``first - last`` when the span has several."""
    return F.when(first == last, dates.iso_text(first)).otherwise(
        F.concat_ws(" - ", dates.iso_text(first), dates.iso_text(last))
    )


def partner_digest_period(oper_metrics: DataFrame, minute_pass: DataFrame, ds=None, de=None) -> DataFrame:
    """KPIs over a whole period per company and vendor, with the date-span label.
    Minute-pass revenue is the vendor's total over the period."""
    rollup = (
        oper_metrics.filter(dt_in_range(ds, de))
        .groupBy("CompanyName", "VendorId")
        .agg(F.min("dt").alias("_first"), F.max("dt").alias("_last"), *measure_sums())
    )
    passes = minute_pass.filter(dt_in_range(ds, de) & F.col("VendorId").isNotNull()).groupBy("VendorId").agg(
        money.sum_money(PASS).alias(PASS)
    )
    joined = rollup.join(passes, "VendorId", "left").withColumn(PASS, money.zero_if_null(PASS))
    return with_kpis(joined).select(
        "CompanyName",
        "VendorId",
        date_span_label(F.col("_first"), F.col("_last")).alias("date_label"),
        *MEASURES,
        PASS,
        TOTAL,
        *RATIOS,
    )


def vendor_revenue_trailing(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Per KPI row: the vendor's total revenue of that day and of the ``days`` days
    ending that day (days without rows count as 0). The window runs per company and
    vendor over at most one row per day, so it never holds raw metric rows."""
    by_day = Window.partitionBy("CompanyName", "VendorId").orderBy(F.unix_date("dt")).rangeBetween(-(days - 1), 0)
    return kpis.select(
        *KEYS,
        TOTAL,
        money.money(F.sum(TOTAL).over(by_day)).alias(f"{TOTAL}_{days}d"),
        F.count(F.lit(1)).over(by_day).alias(f"days_with_data_{days}d"),
    )


def reporting_gaps(oper_metrics: DataFrame) -> DataFrame:
    """Per company and vendor (NULL keys included): the first and last day with metrics,
    how many days have any, how many between them have none, and for how many days
    before the table's last day the vendor has been silent.

    Each day of a group is reduced to one row first, map-side, so neither repeated rows
    nor a busy vendor weigh on the counting."""
    days = oper_metrics.select("CompanyName", "VendorId", "dt").distinct()
    last = latest_metrics_date(oper_metrics)
    found = days.groupBy("CompanyName", "VendorId").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count("dt").alias("days")
    )
    return found.withColumns({
        "missing_days": F.datediff("last_dt", "first_dt") + 1 - F.col("days"),
        "silent_days": F.datediff(F.lit(last), "last_dt").cast("bigint"),
    })


def growth_since_start(kpis: DataFrame) -> DataFrame:
    """Per company and vendor (NULL keys included): the first reported day's rides, revenue
    and rides per operating vehicle next to those of the latest day, from one aggregation
    without a window. A day counts even if all its figures are 0."""
    day = F.struct(
        "dt", F.col("PaidRides").alias("rides"), F.col(TOTAL).alias("gmv"), F.col("rides_by_oper").alias("rides_by_oper")
    )
    ends = kpis.groupBy("CompanyName", "VendorId").agg(F.min_by(day, "dt").alias("first"), F.max_by(day, "dt").alias("last"))
    return ends.select(
        "CompanyName", "VendorId",
        *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("dt", "rides", "gmv", "rides_by_oper")],
        money.money(F.col("last.gmv") - F.col("first.gmv")).alias("gmv_change"),
    )


def latest_metrics_date(oper_metrics: DataFrame):
    """The most recent dt in the metrics (one small aggregate)."""
    return oper_metrics.agg(F.max("dt")).first()[0]


# --------------------------------------------------------------------------
# jobs over a folder of tables


def run_oper_metrics_rollup(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return oper_metrics_rollup(PartnerInputs.load(spark, base).oper_metrics, ds, de)


def run_minute_pass_by_vendor(spark: SparkSession, base: str) -> DataFrame:
    return minute_pass_by_vendor(PartnerInputs.load(spark, base).minute_pass)


def run_partner_kpis(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    i = PartnerInputs.load(spark, base)
    return partner_kpis(i.oper_metrics, i.minute_pass, ds, de)


def run_active_vendors(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    i = PartnerInputs.load(spark, base)
    return active_vendors(partner_kpis(i.oper_metrics, i.minute_pass, ds, de))


def run_partner_digest_period(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    i = PartnerInputs.load(spark, base)
    return partner_digest_period(i.oper_metrics, i.minute_pass, ds, de)


def run_vendor_revenue_7d(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    i = PartnerInputs.load(spark, base)
    return vendor_revenue_trailing(partner_kpis(i.oper_metrics, i.minute_pass, ds, de), 7)


def run_partner_reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    return reporting_gaps(PartnerInputs.load(spark, base).oper_metrics)


def run_vendor_growth_since_start(spark: SparkSession, base: str) -> DataFrame:
    i = PartnerInputs.load(spark, base)
    return growth_since_start(partner_kpis(i.oper_metrics, i.minute_pass))
