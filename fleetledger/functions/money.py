"""Money rules of a balance movement.

Amount parts that do not apply are NULL in the warehouse; every rule here counts a
NULL part as 0. Results are ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.schemas import MONEY


def zero_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast(MONEY))


def money(col: Column) -> Column:
    return col.cast(MONEY)


def debit_total(bonus: str = "debit_bonus", fiat: str = "debit_fiat") -> Column:
    return money(zero_if_null(bonus) + zero_if_null(fiat))


def credit_total(bonus: str = "credit_bonus", fiat: str = "credit_fiat") -> Column:
    return money(zero_if_null(bonus) + zero_if_null(fiat))


def covered_amount(balance: Column, debit: Column) -> Column:
    """The part of ``debit`` that the prior bonus ``balance`` covered.

    0 when the balance is not positive, else the smaller of the two. A negative
    debit with a positive balance therefore gives a negative covered amount
    (``greatest(0, ...)`` would not).
    """
    return money(F.when(balance <= 0, F.lit(0)).otherwise(F.least(balance, debit)))


def sum_money(col: Column | str) -> Column:
    """Sum of amounts, NULL parts skipped, 0 for an empty or all-NULL group."""
    c = F.col(col) if isinstance(col, str) else col
    return money(F.coalesce(F.sum(c), F.lit(0)))


def sum_count(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
