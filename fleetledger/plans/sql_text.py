"""Plain-SQL statements of what several reports return, for checking them with an
independent engine (DuckDB) over the same tables registered as views.

Each statement lives in a ``.sql`` file beside the plan it describes. Some take
small fragments (date bounds, the keyword test) filled in with ``str.format``.
Date bounds are either fixed dates or SQL expressions (:class:`Expr`), so a
default that the jobs derive from the data can be derived the same way in SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from fleetledger.functions import dates
from fleetledger.functions.text import ASCII_LOWER, ASCII_UPPER, FINE_KEYWORD

_HERE = Path(__file__).parent


@dataclass(frozen=True)
class Expr:
    """A date-valued SQL expression."""

    sql: str


# The last business date in payments, and the first.
LAST_PAYMENT_DATE = Expr("(SELECT CAST(max(created_utc) + INTERVAL 3 HOUR AS DATE) FROM payments)")
FIRST_PAYMENT_DATE = Expr("(SELECT CAST(min(created_utc) + INTERVAL 3 HOUR AS DATE) FROM payments)")


def _date(value) -> str:
    if isinstance(value, Expr):
        return value.sql
    return f"DATE '{dates.iso(value)}'"


def load(name: str, **fragments: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return text.format(**fragments) if fragments else text


def fine_test(fold: str = "ascii", column: str = "comment") -> str:
    if fold == "ascii":
        folded = f"translate({column}, '{ASCII_UPPER}', '{ASCII_LOWER}')"
    else:
        folded = f"lower({column})"
    return f"coalesce(strpos({folded}, '{FINE_KEYWORD}') > 0, false)"


def business_range(ds=None, de=None, column: str = "created_utc") -> str:
    parts = [f"{column} IS NOT NULL"]
    if ds is not None:
        parts.append(f"{column} >= CAST({_date(ds)} AS TIMESTAMP) - INTERVAL 3 HOUR")
    if de is not None:
        parts.append(f"{column} < CAST({_date(de)} AS TIMESTAMP) - INTERVAL 3 HOUR")
    return " AND ".join(parts)


def before_end(de=None, column: str = "created_utc") -> str:
    if de is None:
        return "TRUE"
    return f"{column} < CAST({_date(de)} AS TIMESTAMP) - INTERVAL 3 HOUR"


_DOCS_JOIN = "JOIN (SELECT _id AS vendor_id, ReceiptSystem.Inn AS INN FROM vendor_docs) d ON d.vendor_id = k.vendor_id"


def fine_report(ds=None, de=None, fold: str = "ascii", grain: str = "account_day", with_inn: bool = True) -> str:
    return load(
        "fine_report",
        fine_test=fine_test(fold),
        range=business_range(ds, de),
        ride_bound=before_end(de, "rd.created_utc"),
        keep="rn = 1" if grain == "account_day" else "TRUE",
        inn="d.INN" if with_inn else "NULL",
        docs_join=_DOCS_JOIN if with_inn else "",
    )


# Month periods of an as-of date, as SQL expressions.
def month_to_date(as_of) -> tuple[Expr, Expr]:
    a = _date(as_of)
    return Expr(f"CAST(date_trunc('month', {a}) AS DATE)"), Expr(f"CAST({a} + INTERVAL 1 DAY AS DATE)")


def last_month(as_of) -> tuple[Expr, Expr]:
    a = _date(as_of)
    return (
        Expr(f"CAST(date_trunc('month', {a}) - INTERVAL 1 MONTH AS DATE)"),
        Expr(f"CAST(date_trunc('month', {a}) AS DATE)"),
    )


def half_month(as_of) -> tuple[Expr, Expr]:
    a = _date(as_of)
    return (
        Expr(f"CAST(date_trunc('month', {a}) AS DATE)"),
        Expr(f"CAST(date_trunc('month', {a}) + INTERVAL 15 DAY AS DATE)"),
    )


def fine_payments(ds=None, de=None, fold: str = "ascii") -> str:
    return load("fine_payments", fine_test=fine_test(fold), range=business_range(ds, de))


def fine_latest_ride(ds=None, de=None) -> str:
    return load("fine_latest_ride", fine_test=fine_test(), range=business_range(ds, de))


def fine_latest_ride_per_account(ds=None, de=None) -> str:
    return load("fine_latest_ride_per_account", fine_test=fine_test(), range=business_range(ds, de))


def fine_comment_audit(ds=None, de=None) -> str:
    return load(
        "fine_comment_audit",
        ascii_test=fine_test("ascii"),
        unicode_test=fine_test("unicode"),
        range=business_range(ds, de),
    )


def late_fines(ds=None, de=None) -> str:
    return load("late_fines", fine_test=fine_test(), range=business_range(ds, de))


def fine_totals_by_country_month(ds=None, de=None) -> str:
    return load("fine_totals_by_country_month", report=fine_report(ds, de))


def vendor_fine_summary(ds=None, de=None) -> str:
    return load("vendor_fine_summary", report=fine_report(ds, de))


def dropped_fines(ds=None, de=None) -> str:
    return load(
        "dropped_fines",
        fine_test=fine_test(),
        range=business_range(ds, de),
        ride_bound=before_end(de, "rd.created_utc"),
    )


def fine_days_missing(ds=FIRST_PAYMENT_DATE, de=None) -> str:
    if de is None:
        de = Expr(f"CAST({LAST_PAYMENT_DATE.sql} + INTERVAL 1 DAY AS DATE)")
    return load(
        "fine_days_missing",
        report_core=fine_report(ds, de, with_inn=False),
        ds=_date(ds),
        de=_date(de),
    )


def payments_for_business_days(ds=FIRST_PAYMENT_DATE, de=None, company_types=("Franchise",)) -> str:
    if de is None:
        de = Expr(f"CAST({LAST_PAYMENT_DATE.sql} + INTERVAL 1 DAY AS DATE)")
    types = ", ".join("'" + t.replace("'", "''") + "'" for t in company_types)
    return load("payments_for_business_days", range=business_range(ds, de, "p.created_utc"), types=types)


def dt_range(ds=None, de=None, column: str = "dt") -> str:
    parts = [f"{column} IS NOT NULL"]
    if ds is not None:
        parts.append(f"{column} >= {_date(ds)}")
    if de is not None:
        parts.append(f"{column} < {_date(de)}")
    return " AND ".join(parts)


def oper_metrics_rollup(ds=None, de=None) -> str:
    return load("oper_metrics_rollup", range=dt_range(ds, de))


def partner_kpis(ds=None, de=None) -> str:
    return load("partner_kpis", rollup=oper_metrics_rollup(ds, de), range=dt_range(ds, de))


def active_vendors(ds=None, de=None) -> str:
    return load("active_vendors", kpis=partner_kpis(ds, de))


def partner_digest_period(ds=None, de=None) -> str:
    return load("partner_digest_period", range=dt_range(ds, de))


def recipients_without_data(ds=None, de=None) -> str:
    return load("recipients_without_data", range=dt_range(ds, de))


def routed_messages(ds=None, de=None) -> str:
    return load("routed_messages", kpis=partner_kpis(ds, de))


def ledger_import() -> str:
    return load("ledger_import")


def ledger_numbers() -> str:
    return load("ledger_numbers")


# The stored ledger's first and last date, and the day after the last.
_STORED = "(" + "SELECT CAST({agg}(\"Date\") AS DATE) FROM ({sql}) AS st" + ")"


def _stored_date(agg: str) -> Expr:
    return Expr(_STORED.format(agg=agg, sql=load("ledger_import")))


def _plus_days(e: Expr, days: int) -> Expr:
    return Expr(f"CAST({e.sql} + INTERVAL {days} DAY AS DATE)")


PAYMENTS_END = _plus_days(LAST_PAYMENT_DATE, 1)


def ledger_rows(ds, de) -> str:
    return load("ledger_rows", report=fine_report(ds, de), stored=load("ledger_import"))


def fine_daily_load() -> str:
    day = _plus_days(_stored_date("max"), 1)
    return ledger_rows(day, _plus_days(day, 1))


def fine_backfill() -> str:
    return ledger_rows(FIRST_PAYMENT_DATE, PAYMENTS_END)


def ledger_append_once() -> str:
    return ledger_rows(_plus_days(_stored_date("max"), 1), PAYMENTS_END)


def dates_already_loaded() -> str:
    return load("dates_already_loaded", stored=load("ledger_import"))


def ledger_drift() -> str:
    lo, hi = _stored_date("min"), _plus_days(_stored_date("max"), 1)
    return load("ledger_drift", stored=load("ledger_import"), report=fine_report(lo, hi))


def vendors_without_documents(ds=None, de=None) -> str:
    return load("vendors_without_documents", fine_test=fine_test(), range=business_range(ds, de))


def top_fined_accounts(ds=None, de=None, k: int = 20) -> str:
    return load("top_fined_accounts", fine_test=fine_test(), range=business_range(ds, de), k=str(k))


def vendor_message_fields(ds=None, de=None) -> str:
    return load("vendor_message_fields", kpis=partner_kpis(ds, de))


def numeric_type_profile(tables: dict[str, list[str]]) -> str:
    """``tables`` maps each table to its integer columns."""
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, min(\"{c}\") AS lo, max(\"{c}\") AS hi FROM {t}"
        for t, cols in tables.items()
        for c in cols
    ]
    return load("numeric_type_profile", stats="\nUNION ALL\n".join(parts))


def fine_daily_totals(ds=None, de=None) -> str:
    return load("fine_daily_totals", report=fine_report(ds, de))


def vendor_revenue_7d(ds=None, de=None) -> str:
    return load("vendor_revenue_7d", kpis=partner_kpis(ds, de))


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def rendered_message(template: str) -> str:
    """The digest template as a SQL string expression over the formatted fields."""
    import string

    parts = []
    for literal, field, _spec, _conv in string.Formatter().parse(template):
        if literal:
            parts.append(_quote(literal))
        if field:
            parts.append(f"coalesce({field}, '')")
    return " || ".join(parts)


def vendor_messages(template: str, ds=None, de=None) -> str:
    return load("vendor_messages", fields=vendor_message_fields(ds, de), text=rendered_message(template))


def company_messages(template: str, ds=None, de=None) -> str:
    return load(
        "company_messages", kpis=partner_kpis(ds, de), messages=vendor_messages(template, ds, de)
    )


LAST_METRICS_DATE = Expr("(SELECT max(dt) FROM oper_metrics)")


def ledger_export() -> str:
    return load("ledger_export", stored=load("ledger_import"), added=fine_backfill())


def partner_digest_daily(template: str, ds=LAST_METRICS_DATE) -> str:
    de = _plus_days(ds, 1) if isinstance(ds, Expr) else dates.next_day(ds)
    return load("partner_digest_daily", messages=vendor_messages(template, ds, de))


def digest_outbox_all_days(template: str) -> str:
    """The daily outbox rows of every day at once."""
    return load("partner_digest_daily", messages=vendor_messages(template))


def ledger_sheet_duplicates() -> str:
    return load("ledger_sheet_duplicates", stored=load("ledger_import"))


def ledger_restatement(ds="2025-08-01", de="2025-10-01") -> str:
    return load("ledger_restatement", stored=load("ledger_import"), report=fine_report(ds, de))


def partner_digest_outbox_pending(template: str) -> str:
    return load("partner_digest_outbox_pending", outbox=digest_outbox_all_days(template))


def campaign_ride_conversion(hours: int = 24) -> str:
    return load("campaign_ride_conversion", hours=str(hours))


def vendor_growth_since_start() -> str:
    return load("vendor_growth_since_start", kpis=partner_kpis())


def city_fine_rate(ds="2025-08-01", de="2025-10-01") -> str:
    return load(
        "city_fine_rate", ride_range=business_range(ds, de, "rd.created_utc"), report=fine_report(ds, de, grain="payment")
    )


def narrow_tables(tables: dict[str, dict[str, str]]) -> str:
    """``tables`` maps each table to its integer and double columns and their types."""
    parts = []
    for table, columns in tables.items():
        for c, kind in columns.items():
            whole = f'coalesce(isfinite("{c}") AND "{c}" = trunc("{c}") AND abs("{c}") < 9.2e18, true)' if kind == "double" else "true"
            exact = f'coalesce(CAST(TRY_CAST("{c}" AS FLOAT) AS DOUBLE) = "{c}", "{c}" IS NULL)'
            parts.append(load("narrow_column", table=table, column=c, kind=kind, whole=whole, exact=exact))
    return "\nUNION ALL\n".join(parts)


def company_month_statement(ds="2025-08-01", de="2025-10-01") -> str:
    return load("company_month_statement", kpis=partner_kpis(ds, de), report=fine_report(ds, de))


def fine_refunds() -> str:
    return load("fine_refunds", fine_test=fine_test())


def company_fine_files(ds="2025-08-01", de="2025-09-01") -> str:
    return load("company_fine_files", report=fine_report(ds, de))
