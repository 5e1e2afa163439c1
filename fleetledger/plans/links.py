"""Campaign links opened in the app: shape check, parameters and daily counts.

All splitting is per-row array expressions (see ``functions.urls``); the only
shuffle is the de-duplication of repeated link rows, keyed by ``link_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions import dates, urls
from fleetledger.sources.tables import read_table


def distinct_links(app_links: DataFrame) -> DataFrame:
    """One row per link_id: its repeated rows are copies, so a hash ``distinct``
    over the projected columns removes them."""
    return app_links.distinct()


def app_link_split(app_links: DataFrame) -> DataFrame:
    """Per link: whether it is well formed, its root and its number of distinct keys."""
    links = distinct_links(app_links.select("link_id", "url"))
    url = F.col("url")
    return links.select(
        "link_id",
        urls.link_is_valid(url).alias("valid"),
        urls.link_root(url).alias("root"),
        F.when(urls.link_is_valid(url), F.size(urls.link_params(url))).cast("int").alias("n_params"),
    )


def app_link_params(app_links: DataFrame) -> DataFrame:
    """One row per distinct key of every well-formed link, the last repeat winning."""
    links = distinct_links(app_links.select("link_id", "url"))
    return (
        links.filter(urls.link_is_valid(F.col("url")))
        .select("link_id", F.explode(urls.link_params(F.col("url"))).alias("p"))
        .select("link_id", F.col("p.key").alias("key"), F.col("p.value").alias("value"))
    )


def campaign_link_counts(app_links: DataFrame, source_key: str = "utm_source") -> DataFrame:
    """Per click date (UTC+3) and traffic source (exact text, NULL when absent):
    distinct well-formed links and distinct signed-in accounts."""
    links = distinct_links(app_links)
    return (
        links.filter(urls.link_is_valid(F.col("url")))
        .select(
            "link_id",
            "account_id",
            dates.business_date("clicked_utc").alias("click_date"),
            urls.link_param(F.col("url"), source_key).alias("source"),
        )
        .groupBy("click_date", "source")
        .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("account_id").alias("accounts"))
    )


def with_following_ride(clicks: DataFrame, rides: DataFrame, hours: int) -> DataFrame:
    """Adds ``converted``: whether the account has a ride at or after ``clicked_utc`` and
    less than ``hours`` later.

    Time is cut into periods of that length. A ride that counts lies in the click's own
    period, at or after it, or in the next one, less than ``hours`` after it, so each
    period's first and last ride decide. Clicks and rides are never paired: an account's
    rides are summed up per period, which also spreads a busy account over many tasks.
    """
    period = hours * 3_600_000_000

    def micros(time: str) -> Column:
        return F.unix_micros(F.col(time).cast("timestamp"))

    number = F.floor(F.col("_time") / F.lit(period))
    timed = rides.filter(F.col("account_id").isNotNull() & F.col("created_utc").isNotNull())
    spans = (
        timed.select("account_id", micros("created_utc").alias("_time"))
        .groupBy("account_id", number.alias("_period"))
        .agg(F.min("_time").alias("_first"), F.max("_time").alias("_last"))
    )
    # Each period is looked up from its own clicks and from those of the period before.
    reach = spans.select(
        "account_id",
        F.inline(F.array(
            F.struct(F.col("_period"), F.col("_last"), F.lit(None).cast("bigint").alias("_next")),
            F.struct((F.col("_period") - 1).alias("_period"), F.lit(None).cast("bigint").alias("_last"), F.col("_first").alias("_next")),
        )),
    ).groupBy("account_id", "_period").agg(F.max("_last").alias("_last"), F.max("_next").alias("_next"))
    found = clicks.withColumn("_time", micros("clicked_utc")).withColumn("_period", number)
    converted = (F.col("_last") >= F.col("_time")) | (F.col("_next") < F.col("_time") + period)
    return (
        found.join(reach, ["account_id", "_period"], "left")
        .withColumn("converted", F.coalesce(converted, F.lit(False)))
        .drop("_time", "_period", "_last", "_next")
    )


def campaign_ride_conversion(app_links: DataFrame, rides: DataFrame, hours: int = 24) -> DataFrame:
    """Per traffic source and campaign (exact text, NULL when absent): well-formed links
    opened by signed-in accounts, how many a ride followed within ``hours``, and the
    distinct accounts."""
    links = distinct_links(app_links).filter(F.col("account_id").isNotNull() & urls.link_is_valid(F.col("url")))
    clicks = links.select(
        "account_id", "clicked_utc",
        urls.link_param(F.col("url"), "utm_source").alias("source"), urls.link_param(F.col("url"), "utm_campaign").alias("campaign"),
    )
    return (
        with_following_ride(clicks, rides, hours)
        .groupBy("source", "campaign")
        .agg(
            F.count(F.lit(1)).alias("clicks"), F.count_if("converted").alias("converted"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .withColumn("conversion", F.col("converted") / F.col("clicks"))
    )


def run_app_link_split(spark: SparkSession, base: str) -> DataFrame:
    return app_link_split(read_table(spark, base, "app_links"))


def run_app_link_params(spark: SparkSession, base: str) -> DataFrame:
    return app_link_params(read_table(spark, base, "app_links"))


def run_campaign_link_counts(spark: SparkSession, base: str) -> DataFrame:
    return campaign_link_counts(read_table(spark, base, "app_links"))


def run_campaign_ride_conversion(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    return campaign_ride_conversion(read_table(spark, base, "app_links"), read_table(spark, base, "rides"), hours)
