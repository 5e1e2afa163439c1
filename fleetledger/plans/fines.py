"""The fine report and the views built around it.

A *fine* is a payment whose comment contains the keyword after case folding. The
daily report ties each fine to the account's latest ride that started strictly
earlier in a known city, keeps one fine per account and business date, and sums
the money per date, city, vendor, currency and raw comment. The vendor's tax id
(INN) comes from the vendor document collection.

Step order matters for the result and is fixed here: the organisation join and
the city join come before choosing the latest ride and the per-account winner;
the document join comes after aggregation.

Scale notes: the only shuffles of raw-sized data are the removal of repeated
payment rows (hashed on the payment's columns, so skew-free) and the as-of join,
which is split by (account, hour) so that one huge account never lands in one
task. The
per-account-and-day winner is a ``max`` aggregate with map-side partial
aggregation. Whether a dimension is broadcast is left to Spark, which knows its size.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions import dates, money, text
from fleetledger.operators.asof import latest_before
from fleetledger.operators.lookups import unique_by
from fleetledger.schemas import LEDGER_COLUMNS
from fleetledger.sources.tables import FineInputs

GRAINS = ("account_day", "payment")

RIDE_FIELDS = ["ride_utc", "order_id", "city_id", "city"]

# Repeated rows of a payment (or ride, or organisation) are exact copies, so
# ``distinct()`` over a fixed projection removes them. Unlike ``dropDuplicates``
# on the id it plans as a hash aggregate with map-side combine, and every consumer
# of the result shares one identical exchange that Spark reuses.
PAYMENT_COLUMNS = [f.name for f in schemas.PAYMENTS.fields]
REPORT_COLUMNS = [c for c in PAYMENT_COLUMNS if c != "loaded_utc"]
ID_COLUMNS = ["payment_id", "account_id", "created_utc", "vendor_key", "comment"]


class EmptyExtractError(RuntimeError):
    """A required extract has no rows, so the load must not run."""


# --------------------------------------------------------------------------
# building blocks


def fines_in_range(
    payments: DataFrame,
    ds: dates.DateLike | None = None,
    de: dates.DateLike | None = None,
    fold: str = "ascii",
    keyword: str = text.FINE_KEYWORD,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct fine payments whose business date is in ``[ds, de)``, with
    ``columns`` (default: those the report needs; payment_id and created_utc are
    always kept) and ``business_date``. Repeated payment rows are copies and
    appear once. Only the named columns are read from storage."""
    always = ["payment_id", "created_utc"]
    keep = always + [c for c in (columns or REPORT_COLUMNS) if c not in always]
    return (
        payments.filter(dates.business_range_filter("created_utc", ds, de))
        .filter(text.has_keyword(F.col("comment"), keyword, fold))
        .select(*keep)
        .distinct()
        .withColumn("business_date", dates.business_date("created_utc"))
    )


def rides_in_known_cities(rides: DataFrame, locations: DataFrame, de: dates.DateLike | None = None) -> DataFrame:
    """Rides that can be matched: known account and time, a city present in
    ``locations``, starting before the end of the report range."""
    cities = locations.select("city_id", "city")
    return (
        rides.filter(F.col("account_id").isNotNull())
        .filter(dates.before_business_end("created_utc", de))
        .select("order_id", "account_id", F.col("created_utc").alias("ride_utc"), "city_id")
        .join(cities, "city_id")
    )


# Time bucket of the as-of match: one task handles at most one account's rides
# and fines of one bucket. "day" is cheaper when no account is very busy.
ASOF_BUCKET_UNIT = "hour"


def attach_latest_ride(fines: DataFrame, rides: DataFrame, bucket_unit: str | None = None) -> DataFrame:
    """Add ``ride``: the account's latest ride strictly before the fine, ties to the
    larger order id (NULL when there is none)."""
    return latest_before(
        fines,
        rides,
        key="account_id",
        probe_time="created_utc",
        event_fields=RIDE_FIELDS,
        match="ride",
        bucket_unit=bucket_unit or ASOF_BUCKET_UNIT,
    )


def latest_known_ride_state(rides: DataFrame, locations: DataFrame, before) -> DataFrame:
    """Per account, its latest ride in a known city that started before business
    date ``before`` began: ``account_id`` and ``ride`` (struct of RIDE_FIELDS).

    This is the state an incremental daily match needs: with it, a day's fines are
    matched against that day's rides only, instead of the whole ride history. The
    ``max`` per account is a partial aggregate, so a busy account is no hot task.
    """
    cutoff = dates.ts_literal(dates.business_day_start(before))
    known = rides_in_known_cities(rides, locations).filter(F.col("ride_utc") < cutoff)
    return known.groupBy("account_id").agg(F.max(F.struct(*RIDE_FIELDS)).alias("ride"))


def attach_latest_ride_from_state(fines: DataFrame, rides_since: DataFrame, state: DataFrame) -> DataFrame:
    """:func:`attach_latest_ride` for fines at or after the state's cutoff, where
    ``rides_since`` holds the rides from the cutoff on. A state with a ``month`` column
    has a cutoff per month, see ``plans.ride_months``.

    A ride since the fine's cutoff is later than the state's, so only fines without one
    look it up. The others get a key that spreads them: a busy account has recent rides,
    and its fines never meet in one task."""
    recent = attach_latest_ride(fines, rides_since)
    missing = F.col("ride").isNull()
    if "month" in state.columns:
        # Rides of another month may be there too, with a gap in between that only the state covers.
        month_start = F.trunc("business_date", "MM").cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(dates.BUSINESS_OFFSET_HOURS))
        missing = missing | (F.col("ride.ride_utc") < month_start)
    keys = {"_account": F.when(missing, F.col("account_id")).otherwise(F.xxhash64("payment_id")), "_missing": missing}
    known = {"_account": F.col("account_id"), "_missing": F.lit(True)}
    if "month" in state.columns:
        keys["_month"] = F.trunc("business_date", "MM")
        known["_month"] = F.col("month")
    last = state.select(*[column.alias(name) for name, column in known.items()], F.col("ride").alias("_state_ride"))
    return (
        recent.withColumns(keys)
        .join(last, list(keys), "left")
        .withColumn("ride", F.greatest("ride", "_state_ride"))
        .drop("_state_ride", *keys)
    )


def orgs_by_vendor(orgs: DataFrame) -> DataFrame:
    return unique_by(orgs.select("vendor_key", "vendor_id", "company_name"), "vendor_key")


def _winner_struct(*payload: str) -> Column:
    """Ordering for the per-account-and-day winner: latest ride, larger order id,
    later payment time, larger payment id; then the columns to carry along."""
    return F.struct(
        F.col("ride.ride_utc").alias("ride_utc"),
        F.col("ride.order_id").alias("order_id"),
        F.col("created_utc").alias("paid_utc"),
        F.col("payment_id"),
        *[F.col(c) for c in payload],
    )


_CARRIED = [
    "vendor_key",
    "vendor_id",
    "company_name",
    "comment",
    "debit_culture",
    "credit_culture",
    "balance_before",
    "debit_bonus",
    "debit_fiat",
    "credit_bonus",
    "credit_fiat",
]


def keep_latest_per_account_day(matched: DataFrame) -> DataFrame:
    """One fine per account and business date (see :func:`_winner_struct`)."""
    pick = _winner_struct("ride.city", *_CARRIED)
    return matched.groupBy("account_id", "business_date").agg(F.max(pick).alias("w")).select(
        "account_id",
        "business_date",
        F.col("w.paid_utc").alias("created_utc"),
        *[F.col(f"w.{c}").alias(c) for c in ["payment_id", "city", *_CARRIED]],
    )


# --------------------------------------------------------------------------
# per-payment views


def fine_payments(payments: DataFrame, ds=None, de=None, fold: str = "ascii") -> DataFrame:
    """Fine payments of a business-date range: payment_id, account_id,
    business_date, vendor_key and the raw comment."""
    return fines_in_range(payments, ds, de, fold, columns=ID_COLUMNS).select(
        "payment_id", "account_id", "business_date", "vendor_key", "comment"
    )


def payment_money_totals(payments: DataFrame) -> DataFrame:
    """Per distinct payment: total debit and credit, prior bonus balance and the
    part of the debit that balance covered."""
    debit = money.debit_total()
    balance = money.zero_if_null("balance_before")
    return (
        payments.select("payment_id", "balance_before", "debit_bonus", "debit_fiat", "credit_bonus", "credit_fiat")
        .distinct()
        .select(
            "payment_id",
            debit.alias("debit"),
            money.credit_total().alias("credit"),
            money.money(balance).alias("balance"),
            money.covered_amount(balance, debit).alias("covered"),
        )
    )


def with_country(df: DataFrame, currency: DataFrame, country: DataFrame, currency_col: str = "currency") -> DataFrame:
    """Left lookups: currency culture -> country code -> country (NULL when unmatched)."""
    codes = currency.select(F.col("currency_culture").alias(currency_col), "country_code")
    names = country.select("country_code", "country")
    return df.join(codes, currency_col, "left").join(names, "country_code", "left")


def payment_currency(debit: str = "debit_culture", credit: str = "credit_culture") -> Column:
    return F.coalesce(F.col(debit), F.col(credit))


def payment_country(payments: DataFrame, currency: DataFrame, country: DataFrame) -> DataFrame:
    """Per distinct payment: its currency culture, country code and country."""
    base = (
        payments.select("payment_id", "debit_culture", "credit_culture")
        .distinct()
        .select("payment_id", payment_currency().alias("currency"))
    )
    return with_country(base, currency, country).select("payment_id", "currency", "country_code", "country")


def fine_latest_ride(inputs: FineInputs, ds=None, de=None, fold: str = "ascii") -> DataFrame:
    """Each fine with the account's latest strictly earlier ride in a known city."""
    fines = fines_in_range(inputs.payments, ds, de, fold, columns=["account_id"]).filter(
        F.col("account_id").isNotNull()
    )
    rides = rides_in_known_cities(inputs.rides, inputs.locations, de)
    return (
        attach_latest_ride(fines, rides)
        .filter(F.col("ride").isNotNull())
        .select(
            "payment_id",
            "account_id",
            F.col("created_utc").alias("paid_utc"),
            F.col("ride.order_id").alias("order_id"),
            F.col("ride.ride_utc").alias("ride_utc"),
            F.col("ride.city_id").alias("city_id"),
            F.col("ride.city").alias("city"),
        )
    )


def fine_latest_ride_per_account(inputs: FineInputs, ds=None, de=None, fold: str = "ascii") -> DataFrame:
    """One fine per account and business date: the one tied to the newest earlier
    ride (then the later and larger payment), with the number of matched fines."""
    fines = fines_in_range(inputs.payments, ds, de, fold, columns=["account_id"]).filter(
        F.col("account_id").isNotNull()
    )
    rides = rides_in_known_cities(inputs.rides, inputs.locations, de)
    matched = attach_latest_ride(fines, rides).filter(F.col("ride").isNotNull())
    return matched.groupBy("account_id", "business_date").agg(
        F.max(_winner_struct()).alias("w"), F.count(F.lit(1)).alias("fines")
    ).select(
        "account_id",
        "business_date",
        F.col("w.payment_id").alias("payment_id"),
        F.col("w.order_id").alias("order_id"),
        "fines",
    )


def latest_ride_per_account(rides: DataFrame) -> DataFrame:
    """Each account's most recent timed ride (ties to the larger order id) and its
    number of distinct timed rides. City is as stored."""
    timed = rides.filter(F.col("account_id").isNotNull() & F.col("created_utc").isNotNull()).select(
        "account_id", "order_id", "created_utc", "city_id"
    )
    distinct_rides = timed.distinct()
    return distinct_rides.groupBy("account_id").agg(
        F.max(F.struct("created_utc", "order_id", "city_id")).alias("w"),
        F.count(F.lit(1)).alias("rides"),
    ).select(
        "account_id",
        F.col("w.order_id").alias("order_id"),
        F.col("w.created_utc").alias("created_utc"),
        F.col("w.city_id").alias("city_id"),
        "rides",
    )


# --------------------------------------------------------------------------
# the report


def fine_report_core(
    inputs: FineInputs,
    ds: dates.DateLike | None = None,
    de: dates.DateLike | None = None,
    fold: str = "ascii",
    grain: str = "account_day",
) -> DataFrame:
    """The aggregated fine report before the tax-id lookup; keeps ``vendor_id``.

    ``grain="account_day"`` keeps one fine per account and business date, as the
    daily report does; ``grain="payment"`` keeps every fine that has a ride.
    """
    return report_from_fines(fines_in_range(inputs.payments, ds, de, fold), inputs, de, grain)


def report_from_fines(
    fine_rows: DataFrame,
    inputs: FineInputs,
    de: dates.DateLike | None = None,
    grain: str = "account_day",
    ride_state: DataFrame | None = None,
) -> DataFrame:
    """:func:`fine_report_core` over already selected, distinct fines (rows of
    :func:`fines_in_range`); ``inputs.payments`` is not read. Used by the
    streaming report to recompute only the dates a micro-batch touched.

    With ``ride_state`` (see :func:`latest_known_ride_state`), ``inputs.rides``
    only needs the rides from the state's cutoff on, and every fine must be at or
    after that cutoff."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    fines = fine_rows.filter(F.col("account_id").isNotNull()).join(orgs_by_vendor(inputs.orgs), "vendor_key")
    rides = rides_in_known_cities(inputs.rides, inputs.locations, de)
    if ride_state is None:
        matched = attach_latest_ride(fines, rides)
    else:
        matched = attach_latest_ride_from_state(fines, rides, ride_state)
    matched = matched.filter(F.col("ride").isNotNull())
    if grain == "account_day":
        kept = keep_latest_per_account_day(matched)
        users = F.count(F.lit(1))
    else:
        kept = matched.withColumn("city", F.col("ride.city"))
        users = F.count_distinct("account_id")

    debit = money.debit_total()
    rows = kept.select(
        dates.iso_text("business_date").alias("Date"),
        F.col("city").alias("City"),
        F.col("vendor_key").alias("Vendor"),
        "vendor_id",
        F.col("company_name").alias("Company"),
        payment_currency().alias("Currency"),
        F.col("comment").alias("Comment"),
        "account_id",
        debit.alias("debit"),
        money.credit_total().alias("credit"),
        money.covered_amount(money.zero_if_null("balance_before"), debit).alias("covered"),
    )
    report = rows.groupBy("Date", "City", "Vendor", "vendor_id", "Company", "Currency", "Comment").agg(
        F.count(F.lit(1)).alias("Transactions"),
        users.alias("Users"),
        money.sum_money("debit").alias("Fine"),
        money.sum_money("covered").alias("GMV"),
        money.sum_money("credit").alias("Compensation"),
    )
    return with_country(report, inputs.currency, inputs.country, currency_col="Currency").withColumnRenamed(
        "country", "Country"
    )


def vendor_tax_ids(vendor_docs: DataFrame) -> DataFrame:
    """vendor_id and INN (``ReceiptSystem.Inn`` as stored, NULL when absent)."""
    return vendor_docs.select(
        F.col("_id").cast("string").alias("vendor_id"), F.col("ReceiptSystem.Inn").alias("INN")
    )


def attach_inn(core: DataFrame, vendor_docs: DataFrame) -> DataFrame:
    """Add INN by the vendor's document; rows whose vendor has no document drop."""
    docs = vendor_tax_ids(vendor_docs)
    return core.join(docs, "vendor_id").select(*LEDGER_COLUMNS)


def fine_report(
    inputs: FineInputs,
    ds: dates.DateLike | None = None,
    de: dates.DateLike | None = None,
    fold: str = "ascii",
    grain: str = "account_day",
) -> DataFrame:
    """The 13-column fine report for business dates ``[ds, de)``."""
    return attach_inn(fine_report_core(inputs, ds, de, fold, grain), inputs.vendor_docs)


def _covered_share(covered: str, fine: str) -> Column:
    return F.when(F.col(fine) != 0, F.col(covered).cast("double") / F.col(fine).cast("double"))


def fine_totals_by_country_month(report: DataFrame) -> DataFrame:
    """Monthly totals per country and currency; currencies are never mixed."""
    return (
        report.groupBy(F.substring("Date", 1, 7).alias("Month"), "Country", "Currency")
        .agg(
            money.sum_count("Transactions").alias("transactions"),
            money.sum_money("Fine").alias("fine"),
            money.sum_money("GMV").alias("covered"),
            money.sum_money("Compensation").alias("compensation"),
        )
        .withColumn("covered_share", _covered_share("covered", "fine"))
    )


def vendor_fine_summary(report: DataFrame) -> DataFrame:
    """Monthly totals per vendor and currency with the vendor's company and INN."""
    return (
        report.groupBy(F.substring("Date", 1, 7).alias("Month"), "Vendor", "Currency", "Company", "INN")
        .agg(
            money.sum_count("Transactions").alias("transactions"),
            money.sum_money("Fine").alias("fine"),
            money.sum_money("GMV").alias("covered"),
            money.sum_money("Compensation").alias("compensation"),
        )
        .withColumn("covered_share", _covered_share("covered", "fine"))
        .select(
            "Month", "Vendor", "Currency", "Company", "INN",
            "transactions", "fine", "covered", "compensation", "covered_share",
        )
    )


def dropped_fines(inputs: FineInputs, ds=None, de=None, fold: str = "ascii") -> DataFrame:
    """Fines of the range that the report leaves out, with the first reason:
    ``no_org``, ``no_ride``, ``not_latest`` or ``no_document``."""
    fines = fines_in_range(inputs.payments, ds, de, fold, columns=["account_id", "vendor_key"])
    orgs = orgs_by_vendor(inputs.orgs).withColumn("_org", F.lit(True))
    flagged = fines.join(orgs, "vendor_key", "left")
    has_org = F.col("_org").isNotNull()
    eligible = has_org & F.col("account_id").isNotNull()

    out_cols = ["payment_id", "account_id", "business_date", "vendor_key"]
    early = flagged.filter(~eligible).select(
        *out_cols, F.when(~has_org, F.lit("no_org")).otherwise(F.lit("no_ride")).alias("reason")
    )

    rides = rides_in_known_cities(inputs.rides, inputs.locations, de)
    matched = attach_latest_ride(flagged.filter(eligible), rides)
    no_ride = matched.filter(F.col("ride").isNull()).select(*out_cols, F.lit("no_ride").alias("reason"))

    with_ride = matched.filter(F.col("ride").isNotNull())
    winners = with_ride.groupBy("account_id", "business_date").agg(
        F.max(_winner_struct("vendor_id")).alias("w")
    ).select(F.col("w.payment_id").alias("payment_id"), F.col("w.vendor_id").alias("vendor_id"), F.lit(True).alias("_won"))
    docs = vendor_tax_ids(inputs.vendor_docs).select("vendor_id").distinct().withColumn(
        "_doc", F.lit(True)
    )
    judged = (
        with_ride.drop("vendor_id")
        .join(winners, "payment_id", "left")
        .join(docs, "vendor_id", "left")
        .select(
            *out_cols,
            F.when(F.col("_won").isNull(), F.lit("not_latest"))
            .when(F.col("_doc").isNull(), F.lit("no_document"))
            .alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
    return early.unionByName(no_ride).unionByName(judged)


def fine_comment_audit(payments: DataFrame, ds=None, de=None) -> DataFrame:
    """Every distinct raw comment of the range with its payment count and whether
    each folding rule treats it as a fine."""
    return (
        payments.filter(dates.business_range_filter("created_utc", ds, de))
        .filter(F.col("comment").isNotNull())
        .groupBy("comment")
        .agg(F.count_distinct("payment_id").alias("payments"))
        .withColumns(
            {
                "ascii_match": text.has_keyword(F.col("comment"), fold="ascii"),
                "unicode_match": text.has_keyword(F.col("comment"), fold="unicode"),
            }
        )
    )


# Hour (UTC) at which the daily load runs on the day after a business date.
DAILY_LOAD_HOUR_UTC = 5


def late_fines(payments: DataFrame, ds=None, de=None, fold: str = "ascii") -> DataFrame:
    """Per business date: fines, fines that reached the warehouse at or after the
    next day's scheduled load, and their debit."""
    fines = fines_in_range(payments, ds, de, fold, columns=["loaded_utc", "debit_bonus", "debit_fiat"])
    load_time = F.date_add("business_date", 1).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(DAILY_LOAD_HOUR_UTC)
    )
    late = F.col("loaded_utc") >= load_time
    return fines.groupBy(dates.iso_text("business_date").alias("Date")).agg(
        F.count(F.lit(1)).alias("fines"),
        F.count_if(late).alias("late_fines"),
        money.sum_money(F.when(late, money.debit_total())).alias("late_debit"),
    )


def business_date_span(payments: DataFrame) -> tuple:
    """``(first, last + 1 day)`` business dates present in ``payments`` (one small
    aggregate). Used as the default range of calendar-based views."""
    row = payments.select(dates.business_date("created_utc").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        raise EmptyExtractError("payments has no dated rows")
    return row["lo"], dates.next_day(row["hi"])


def latest_business_date(payments: DataFrame):
    """The last business date present in ``payments``."""
    return dates.as_date(business_date_span(payments)[1]) - datetime.timedelta(days=1)


def fine_days_missing(spark: SparkSession, inputs: FineInputs, ds=None, de=None, fold: str = "ascii") -> DataFrame:
    """Calendar dates of ``[ds, de)`` for which the report has no row before the
    tax-id lookup, so a daily load of that date would fail."""
    if ds is None or de is None:
        lo, hi = business_date_span(inputs.payments)
        ds, de = ds or lo, de or hi
    have = fine_report_core(inputs, ds, de, fold).select("Date").distinct()
    calendar = dates.date_range_frame(spark, ds, de).select(dates.iso_text("day").alias("Date"))
    return calendar.join(have, "Date", "left_anti")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail the run when ``df`` is empty."""
    if df.isEmpty():
        raise EmptyExtractError(f"{what} is empty")
    return df


def vendor_docs_scan(vendor_docs: DataFrame) -> DataFrame:
    """vendor_id and INN of every vendor document; fails when there are none."""
    require_rows(vendor_docs.select("_id"), "vendor document collection")
    return vendor_tax_ids(vendor_docs)


# --------------------------------------------------------------------------
# parameterised extract


PAYMENTS_FOR_BUSINESS_DAYS_SQL = """
SELECT p.*, to_date(p.created_utc + INTERVAL 3 HOURS) AS business_date
FROM {payments} AS p
WHERE p.created_utc >= to_timestamp_ntz(:ds) - INTERVAL 3 HOURS
  AND p.created_utc <  to_timestamp_ntz(:de) - INTERVAL 3 HOURS
  AND p.vendor_key IN (
      SELECT o.vendor_key FROM {orgs} AS o WHERE array_contains(:company_types, o.company_type)
  )
"""


def payments_for_business_days(
    spark: SparkSession,
    payments: DataFrame,
    orgs: DataFrame,
    ds: dates.DateLike,
    de: dates.DateLike,
    company_types: list[str] | tuple[str, ...] = ("Franchise",),
) -> DataFrame:
    """Payments of business dates ``[ds, de)`` whose vendor belongs to one of
    ``company_types``, as stored (repeats kept), plus ``business_date``.

    Dates and the type list are bound as typed parameters, never spliced into the
    query text; ``IN`` is a semi-join, so repeated organisation rows do not
    multiply payments.
    """
    return spark.sql(
        PAYMENTS_FOR_BUSINESS_DAYS_SQL,
        args={
            "ds": dates.iso(ds),
            "de": dates.iso(de),
            "company_types": F.array(*[F.lit(t) for t in company_types]),
        },
        payments=payments,
        orgs=orgs,
    )


# --------------------------------------------------------------------------
# jobs over a folder of tables


def run_fine_payments(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_payments(FineInputs.load(spark, base).payments, ds, de, fold="ascii")


def run_fine_payments_unicode(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_payments(FineInputs.load(spark, base).payments, ds, de, fold="unicode")


def run_payment_money_totals(spark: SparkSession, base: str) -> DataFrame:
    return payment_money_totals(FineInputs.load(spark, base).payments)


def run_payment_country(spark: SparkSession, base: str) -> DataFrame:
    i = FineInputs.load(spark, base)
    return payment_country(i.payments, i.currency, i.country)


def run_fine_latest_ride(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_latest_ride(FineInputs.load(spark, base), ds, de)


def run_fine_latest_ride_per_account(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_latest_ride_per_account(FineInputs.load(spark, base), ds, de)


def run_latest_ride_per_account(spark: SparkSession, base: str) -> DataFrame:
    return latest_ride_per_account(FineInputs.load(spark, base).rides)


def run_fine_report(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_report(FineInputs.load(spark, base), ds, de)


def run_fine_report_by_payment(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_report(FineInputs.load(spark, base), ds, de, grain="payment")


def run_fine_report_unicode(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_report(FineInputs.load(spark, base), ds, de, fold="unicode")


def _period_report(spark: SparkSession, base: str, period, as_of=None) -> DataFrame:
    inputs = FineInputs.load(spark, base)
    if as_of is None:
        as_of = latest_business_date(inputs.payments)
    ds, de = period(as_of)
    return fine_report(inputs, ds, de)


def run_fine_report_month_to_date(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Month to date, as of the given date (default: the last business date present)."""
    return _period_report(spark, base, dates.month_to_date, as_of)


def run_fine_report_last_month(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The calendar month before ``as_of``'s month (default as in month to date)."""
    return _period_report(spark, base, dates.last_month, as_of)


def run_fine_report_half_month(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The 1st to 15th of ``as_of``'s month (default as in month to date)."""
    return _period_report(spark, base, dates.half_month, as_of)


def run_fine_totals_by_country_month(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_totals_by_country_month(fine_report(FineInputs.load(spark, base), ds, de))


def run_vendor_fine_summary(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return vendor_fine_summary(fine_report(FineInputs.load(spark, base), ds, de))


def run_dropped_fines(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return dropped_fines(FineInputs.load(spark, base), ds, de)


def run_fine_comment_audit(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_comment_audit(FineInputs.load(spark, base).payments, ds, de)


def run_late_fines(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return late_fines(FineInputs.load(spark, base).payments, ds, de)


def run_fine_days_missing(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_days_missing(spark, FineInputs.load(spark, base), ds, de)


def run_vendor_docs_scan(spark: SparkSession, base: str) -> DataFrame:
    return vendor_docs_scan(FineInputs.load(spark, base).vendor_docs)


def run_payments_for_business_days(
    spark: SparkSession, base: str, ds=None, de=None, company_types=("Franchise",)
) -> DataFrame:
    """Default range: every business date present in payments."""
    inputs = FineInputs.load(spark, base)
    if ds is None or de is None:
        lo, hi = business_date_span(inputs.payments)
        ds, de = ds or lo, de or hi
    return payments_for_business_days(spark, inputs.payments, inputs.orgs, ds, de, company_types)


# --------------------------------------------------------------------------
# data-quality and top-k views


def vendors_without_documents(inputs: FineInputs, ds=None, de=None, fold: str = "ascii") -> DataFrame:
    """Vendors whose organisation has no vendor document (or no vendor_id), so their
    fines can never reach the report, with the number of fines of the range they
    hold. Sorted by nothing; one row per vendor_key."""
    orgs = unique_by(inputs.orgs.select("vendor_key", "vendor_id", "company_name"), "vendor_key")
    docs = vendor_tax_ids(inputs.vendor_docs).select("vendor_id").distinct().withColumn(
        "_doc", F.lit(True)
    )
    missing = orgs.join(docs, "vendor_id", "left").filter(F.col("_doc").isNull()).drop("_doc")
    counts = (
        fines_in_range(inputs.payments, ds, de, fold, columns=["vendor_key"])
        .groupBy("vendor_key")
        .agg(F.count(F.lit(1)).alias("fines"))
    )
    return missing.join(counts, "vendor_key", "left").select(
        "vendor_key", "vendor_id", "company_name", F.coalesce("fines", F.lit(0)).alias("fines")
    )


def top_fined_accounts(payments: DataFrame, ds=None, de=None, k: int = 20, fold: str = "ascii") -> DataFrame:
    """The ``k`` accounts with the most fines in the range (ties to the smaller
    account id), with their fine total and share of all fines. Spark computes the
    top ``k`` per partition and merges only those, so no account list is gathered;
    the denominator of the share is one count."""
    fines = fines_in_range(payments, ds, de, fold, columns=["account_id", "debit_bonus", "debit_fiat"])
    per_account = fines.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fines"), money.sum_money(money.debit_total()).alias("fine_total")
    )
    total = fines.count()
    top = per_account.orderBy(F.col("fines").desc(), F.col("account_id").asc()).limit(k)
    share = F.col("fines") / F.lit(total) if total else F.lit(None).cast("double")
    return top.select("account_id", "fines", "fine_total", share.alias("share"))


def run_vendors_without_documents(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return vendors_without_documents(FineInputs.load(spark, base), ds, de)


def run_top_fined_accounts(spark: SparkSession, base: str, ds=None, de=None, k: int = 20) -> DataFrame:
    return top_fined_accounts(FineInputs.load(spark, base).payments, ds, de, k)


def fine_daily_totals(report: DataFrame) -> DataFrame:
    """Per business date and currency: report rows, fines, fined accounts and the
    three amounts, with the covered share. Currencies are never added together."""
    return (
        report.groupBy("Date", "Currency")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            money.sum_count("Transactions").alias("transactions"),
            money.sum_count("Users").alias("users"),
            money.sum_money("Fine").alias("fine"),
            money.sum_money("GMV").alias("covered"),
            money.sum_money("Compensation").alias("compensation"),
        )
        .withColumn("covered_share", _covered_share("covered", "fine"))
    )


def run_fine_daily_totals(spark: SparkSession, base: str, ds=None, de=None) -> DataFrame:
    return fine_daily_totals(fine_report(FineInputs.load(spark, base), ds, de))


def city_fine_rate(inputs: FineInputs, ds=None, de=None) -> DataFrame:
    """Per month and city: rides, fines and fines per thousand rides, to find cities where
    riders are fined unusually often. A fine counts in the city of the account's latest
    earlier ride. Both sides are summed up before they are joined, and either may be
    missing. Cities that share a name form one row."""
    cities = inputs.locations.select("city_id", F.col("city").alias("City"))
    rides = (
        inputs.rides.filter(dates.business_range_filter("created_utc", ds, de))
        .select("order_id", "created_utc", "city_id")
        .distinct()
        .groupBy(F.date_format(dates.business_date("created_utc"), "yyyy-MM").alias("Month"), "city_id")
        .agg(F.count(F.lit(1)).alias("rides"))
        .join(cities, "city_id")
        .groupBy("Month", "City")
        .agg(F.sum("rides").alias("rides"))
    )
    report = fine_report(inputs, ds, de, grain="payment")
    fines = report.groupBy(F.substring("Date", 1, 7).alias("Month"), "City").agg(F.sum("Transactions").alias("fines"))
    both = rides.join(fines, ["Month", "City"], "full")
    return both.select(
        "Month", "City", F.coalesce("rides", F.lit(0)).alias("rides"), F.coalesce("fines", F.lit(0)).alias("fines")
    ).withColumn("fines_per_1000", F.when(F.col("rides") > 0, 1000 * F.col("fines") / F.col("rides")))


def run_city_fine_rate(spark: SparkSession, base: str, ds="2025-08-01", de="2025-10-01") -> DataFrame:
    return city_fine_rate(FineInputs.load(spark, base), ds, de)
