"""Declared schemas of the warehouse tables and of the tables the jobs write.

Readers always pass these schemas instead of inferring types, so a missing or
re-typed column fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("account_id", T.LongType()),
    ("created_utc", TS),
    ("vendor_key", T.StringType()),
    ("comment", T.StringType()),
    ("debit_culture", T.StringType()),
    ("credit_culture", T.StringType()),
    ("balance_before", MONEY),
    ("debit_bonus", MONEY),
    ("debit_fiat", MONEY),
    ("credit_bonus", MONEY),
    ("credit_fiat", MONEY),
    ("loaded_utc", TS),
)

RIDES = _schema(
    ("order_id", T.LongType()),
    ("account_id", T.LongType()),
    ("created_utc", TS),
    ("city_id", T.LongType()),
    ("loaded_utc", TS),
)

ORGS = _schema(
    ("vendor_key", T.StringType()),
    ("vendor_id", T.StringType()),
    ("company_name", T.StringType()),
    ("company_type", T.StringType()),
    ("vendor_name", T.StringType()),
)

CURRENCY = _schema(("currency_culture", T.StringType()), ("country_code", T.StringType()))
COUNTRY = _schema(("country_code", T.StringType()), ("country", T.StringType()))
LOCATIONS = _schema(("city_id", T.LongType()), ("city", T.StringType()))

RECEIPT_SYSTEM = _schema(
    ("Inn", T.StringType()),
    ("Provider", T.StringType()),
    ("TaxMode", T.StringType()),
)

VENDOR_DOCS = _schema(
    ("_id", T.StringType()),
    ("Name", T.StringType()),
    ("ReceiptSystem", RECEIPT_SYSTEM),
    ("UpdatedAt", TS),
)

RECIPIENTS = _schema(
    ("row_no", T.LongType()),
    ("CompanyName", T.StringType()),
    ("ChatId", T.LongType()),
    ("in_bot", T.IntegerType()),
)

OPER_METRICS = _schema(
    ("dt", T.DateType()),
    ("CompanyName", T.StringType()),
    ("VendorId", T.StringType()),
    ("Total_bikespark", T.LongType()),
    ("work", T.LongType()),
    ("avail", T.LongType()),
    ("ActiveUsers", T.LongType()),
    ("PaidRides", T.LongType()),
    ("GMVRides_RUB", MONEY),
    ("Cash_RUB", MONEY),
    ("PaidBonus_RUB", MONEY),
    ("FreeBonus_RUB", MONEY),
)

MINUTE_PASS = _schema(
    ("dt", T.DateType()),
    ("VendorId", T.StringType()),
    ("GMVMinutePass_RUB", MONEY),
)

APP_LINKS = _schema(
    ("link_id", T.LongType()),
    ("account_id", T.LongType()),
    ("clicked_utc", TS),
    ("url", T.StringType()),
)

# The ledger's column order is fixed: eight text columns, then five measures.
LEDGER_TEXT_COLUMNS = ["Date", "Country", "City", "Vendor", "Company", "INN", "Currency", "Comment"]
LEDGER_COUNT_COLUMNS = ["Transactions", "Users"]
LEDGER_AMOUNT_COLUMNS = ["Fine", "GMV", "Compensation"]
LEDGER_COLUMNS = LEDGER_TEXT_COLUMNS + LEDGER_COUNT_COLUMNS + LEDGER_AMOUNT_COLUMNS

LEDGER = _schema(
    *[(c, T.StringType()) for c in LEDGER_TEXT_COLUMNS],
    *[(c, T.LongType()) for c in LEDGER_COUNT_COLUMNS],
    *[(c, MONEY) for c in LEDGER_AMOUNT_COLUMNS],
)

# A ledger as published in a sheet: every cell is text.
LEDGER_TEXT = _schema(*[(c, T.StringType()) for c in LEDGER_COLUMNS])

# The digest outbox as stored: partitioned by dt, which comes last on read.
OUTBOX = _schema(
    ("ChatId", T.LongType()),
    ("CompanyName", T.StringType()),
    ("VendorId", T.StringType()),
    ("seq", T.IntegerType()),
    ("message_id", T.StringType()),
    ("text", T.StringType()),
    ("dt", T.DateType()),
)

# Attempts to deliver outbox messages, in order of attempt.
DELIVERY_LOG = _schema(("message_id", T.StringType()), ("delivered_utc", TS), ("status", T.StringType()))

# Order lines and app events, which only the type jobs read.
LINEITEM = _schema(
    ("l_orderkey", T.LongType()),
    ("l_partkey", T.LongType()),
    ("l_suppkey", T.LongType()),
    ("l_linenumber", T.IntegerType()),
    ("l_quantity", T.DoubleType()),
    ("l_extendedprice", T.DoubleType()),
    ("l_discount", T.DoubleType()),
    ("l_tax", T.DoubleType()),
    ("l_returnflag", T.StringType()),
    ("l_linestatus", T.StringType()),
    ("l_shipdate", TS),
)

EVENTS = _schema(
    ("event_id", T.LongType()),
    ("ts", TS),
    ("user_id", T.LongType()),
    ("event_type", T.StringType()),
    ("value", T.DoubleType()),
    ("props", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "payments": PAYMENTS,
    "rides": RIDES,
    "orgs": ORGS,
    "currency": CURRENCY,
    "country": COUNTRY,
    "locations": LOCATIONS,
    "vendor_docs": VENDOR_DOCS,
    "recipients": RECIPIENTS,
    "oper_metrics": OPER_METRICS,
    "minute_pass": MINUTE_PASS,
    "app_links": APP_LINKS,
    "delivery_log": DELIVERY_LOG,
    "lineitem": LINEITEM,
    "events": EVENTS,
}
