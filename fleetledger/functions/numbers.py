"""Reading and writing numbers in the Russian sheet style.

The published ledger writes ``12 500,5``: U+00A0 between thousands and a decimal
comma. Partner messages group digits with a plain space and round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.schemas import MONEY

NBSP = "\u00a0"


def normalise_locale_number(text: Column) -> Column:
    """Drop U+00A0 and turn the decimal comma into a point."""
    return F.replace(F.replace(text, F.lit(NBSP), F.lit("")), F.lit(","), F.lit("."))


def parse_decimal(text: Column, dtype=MONEY) -> Column:
    """The cell as ``dtype``, NULL when it is empty or not a number."""
    return normalise_locale_number(text).try_cast(dtype)


def parse_whole(text: Column) -> Column:
    """The cell as a whole number (bigint), NULL when not a whole number."""
    value = normalise_locale_number(text).try_cast("decimal(38,10)")
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def format_ru_amount(value: Column, decimals: int = 2) -> Column:
    """Amount text as the ledger sheet writes it: ``1 234,50``."""
    return F.translate(F.format_number(value, decimals), ",.", NBSP + ",")


def format_grouped(value: Column, decimals: int = 0) -> Column:
    """Digits grouped by three with a plain space, rounded half to even.

    ``format_number`` rounds the exact value it is given: a decimal exactly, a
    double by its binary value, so 2.675 as a double shows ``2.67``.
    """
    return F.translate(F.format_number(value, decimals), ",", " ")
