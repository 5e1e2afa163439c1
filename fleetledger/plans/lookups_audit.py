"""Keys that their lookup tables do not know, before reports silently lose the rows behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.plans.digest import company_chat_routes
from fleetledger.plans.fines import payment_currency
from fleetledger.sources.tables import FineInputs, PartnerInputs


def missing_keys(source: str, rows: DataFrame, key: Column, known: DataFrame, record_id: str | None = None) -> DataFrame:
    """source, missing_key and the ``records`` behind it, for each key of ``rows`` that is not
    in the only column of ``known``. NULL is in no lookup. Records are distinct
    ``record_id``, or all rows without one.

    Keys are counted before they meet the lookup, so a key that very many rows share is
    one row there."""
    keyed = rows.select(key.cast("string").alias("missing_key"), *([record_id] if record_id else []))
    counts = (keyed.distinct() if record_id else keyed).groupBy("missing_key").agg(F.count(F.lit(1)).alias("records"))
    lookup = known.toDF("missing_key").select(F.col("missing_key").cast("string")).distinct()
    return counts.join(lookup, "missing_key", "left_anti").select(F.lit(source).alias("source"), "missing_key", "records")


def unmatched_keys(fine: FineInputs, partner: PartnerInputs) -> DataFrame:
    """Every unmatched key of the lookups that the fine report and the partner digest make."""
    routes = company_chat_routes(partner.recipients).filter(F.col("ChatId").isNotNull())
    metrics = partner.oper_metrics
    found = [
        missing_keys("payments.vendor_key", fine.payments, F.col("vendor_key"), fine.orgs.select("vendor_key"), "payment_id"),
        missing_keys("payments.currency", fine.payments, payment_currency(), fine.currency.select("currency_culture"), "payment_id"),
        missing_keys("currency.country_code", fine.currency, F.col("country_code"), fine.country.select("country_code"), "currency_culture"),
        missing_keys("rides.city_id", fine.rides, F.col("city_id"), fine.locations.select("city_id"), "order_id"),
        missing_keys("orgs.vendor_id", fine.orgs, F.col("vendor_id"), fine.vendor_docs.select("_id"), "vendor_key"),
        missing_keys("minute_pass.VendorId", partner.minute_pass, F.col("VendorId"), metrics.select("VendorId")),
        missing_keys("oper_metrics.CompanyName", metrics, F.col("CompanyName"), routes.select("CompanyName")),
    ]
    return reduce(DataFrame.unionByName, found)


def run_unmatched_keys(spark: SparkSession, base: str) -> DataFrame:
    return unmatched_keys(FineInputs.load(spark, base), PartnerInputs.load(spark, base))
