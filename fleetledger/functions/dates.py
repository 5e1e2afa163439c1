"""Business dates, date bounds and month periods.

The business day runs on a fixed UTC+3 offset (not a named zone): a business date
D covers UTC times from D-1 21:00 inclusive to D 21:00 exclusive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_OFFSET_HOURS = 3

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def iso(value: DateLike) -> str:
    return as_date(value).isoformat()


def next_day(value: DateLike) -> dt.date:
    return as_date(value) + dt.timedelta(days=1)


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (no zone conversion)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def business_date(ts: Column | str, offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """date(ts + offset): the business date of a UTC time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col + F.make_dt_interval(hours=F.lit(offset_hours)))


def business_day_start(day: DateLike, offset_hours: int = BUSINESS_OFFSET_HOURS) -> dt.datetime:
    """The UTC time at which business date ``day`` starts."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day) - dt.timedelta(hours=offset_hours)


def business_range_filter(
    ts: Column | str,
    ds: DateLike | None,
    de: DateLike | None,
    offset_hours: int = BUSINESS_OFFSET_HOURS,
) -> Column:
    """``ds <= business_date(ts) < de`` written on the bare column.

    The bounds are shifted instead of the column, so the comparison reaches the
    Parquet scan as a pushed filter. ``None`` leaves that side open; a NULL time
    never passes.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = col.isNotNull()
    if ds is not None:
        cond = cond & (col >= ts_literal(business_day_start(ds, offset_hours)))
    if de is not None:
        cond = cond & (col < ts_literal(business_day_start(de, offset_hours)))
    return cond


def business_dates_filter(ts: Column | str, days: list[DateLike], offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """``business_date(ts)`` is one of ``days``; neighbouring days become one range on the bare column."""
    found = F.lit(False)
    ordered = sorted({as_date(day) for day in days})
    starts = [day for day in ordered if day - dt.timedelta(days=1) not in ordered]
    ends = [next_day(day) for day in ordered if next_day(day) not in ordered]
    for start, end in zip(starts, ends, strict=True):
        found = found | business_range_filter(ts, start, end, offset_hours)
    return found


def before_business_end(ts: Column | str, de: DateLike | None, offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """``ts`` lies before the end of the range ``[.., de)``; true when ``de`` is open."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if de is None:
        return col.isNotNull()
    return col < ts_literal(business_day_start(de, offset_hours))


def iso_text(date_col: Column | str) -> Column:
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(col, "yyyy-MM-dd")


def date_range_frame(spark, ds: DateLike, de: DateLike, name: str = "day"):
    """One row per calendar date in ``[ds, de)``; generated by Spark, not the driver."""
    start, end = as_date(ds), as_date(de)
    if end <= start:
        return spark.range(0).select(F.lit(None).cast("date").alias(name)).limit(0)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.make_interval(days=F.lit(1)))
        ).alias(name)
    )


# Month periods. Each returns a half-open range [start, end) of dates, so it can
# be passed to any job that takes DS and DE.


def month_to_date(as_of: DateLike) -> tuple[dt.date, dt.date]:
    """From the first of ``as_of``'s month through ``as_of`` itself."""
    d = as_date(as_of)
    return d.replace(day=1), d + dt.timedelta(days=1)


def last_month(as_of: DateLike) -> tuple[dt.date, dt.date]:
    """The whole calendar month before ``as_of``'s month."""
    first = as_date(as_of).replace(day=1)
    prev_first = (first - dt.timedelta(days=1)).replace(day=1)
    return prev_first, first


def half_month(as_of: DateLike) -> tuple[dt.date, dt.date]:
    """The 1st to the 15th of ``as_of``'s month, whatever day ``as_of`` is."""
    first = as_date(as_of).replace(day=1)
    return first, first.replace(day=16)


def in_month_to_date(date_col: Column, as_of: Column) -> Column:
    """Column form of :func:`month_to_date`, for filtering a date column."""
    return date_col.between(F.trunc(as_of, "MM"), as_of)


def in_last_month(date_col: Column, as_of: Column) -> Column:
    start = F.add_months(F.trunc(as_of, "MM"), -1)
    return date_col.between(start, F.date_sub(F.trunc(as_of, "MM"), 1))


def in_half_month(date_col: Column, as_of: Column) -> Column:
    start = F.trunc(as_of, "MM")
    return date_col.between(start, F.date_add(start, 14))
