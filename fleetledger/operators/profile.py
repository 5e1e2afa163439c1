"""Numeric type profiles: the narrowest type that holds every value of a column.

One aggregate pass per table computes each column's min and max (and, for
floating columns, whether every value is whole or survives a float32 round trip);
the decision is a small expression over that one-row result. Narrowing happens
only where it loses nothing: no value changes when cast to the chosen type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Signed integer types, narrowest first, with their inclusive ranges.
INTEGER_TYPES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def _narrowest_integer(lo, hi):
    if lo is None:
        return F.lit(INTEGER_TYPES[0][0])
    expr = None
    for name, low, high in reversed(INTEGER_TYPES):
        cond = (lo >= F.lit(low)) & (hi <= F.lit(high))
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def integer_profile(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """One row per integer column: table_name, column_name and the narrowest of
    tinyint, smallint, int, bigint holding all its non-NULL values (tinyint for an
    all-NULL column)."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGRAL)]
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, narrowest string")
    stats = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"{c}__lo").isNull(), F.lit(INTEGER_TYPES[0][0]))
            .otherwise(_narrowest_integer(F.col(f"{c}__lo"), F.col(f"{c}__hi")))
            .alias("narrowest"),
        )
        for c in cols
    ]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.narrowest"
    )


def _statistics(c: Column, dtype: T.DataType) -> Column:
    """What decides a column's type: its range and, for floating numbers, whether all values
    are whole numbers of 64 bits, and whether all survive single precision."""
    whole = exact = F.lit(True)
    if isinstance(dtype, _FLOATING):
        # Not-a-number compares as larger than everything, so it is never in range.
        value = c.cast("double")
        fits = (F.rint(value) == value) & (value >= -(2.0**63)) & (value < 2.0**63)
        whole = F.bool_and(c.isNull() | fits)
        exact = F.bool_and(c.isNull() | (value.cast("float").cast("double") == value))
    return F.struct(F.min(c).alias("lo"), F.max(c).alias("hi"), F.coalesce(whole, F.lit(True)).alias("whole"),
                    F.coalesce(exact, F.lit(True)).alias("exact"))


def _narrowest(lo, hi, whole: bool, exact: bool) -> str:
    if lo is None:
        return INTEGER_TYPES[0][0]
    if whole:
        return next(name for name, low, high in INTEGER_TYPES if low <= lo and hi <= high)
    return "float" if exact else "double"


def narrow_types(df: DataFrame) -> dict[str, str]:
    """The narrowest lossless type of every integer and floating column, from one pass.

    Floating columns become integers when all values are whole (-0.0 counts as 0), else
    ``float`` when single precision holds them, as it does infinities and not-a-number,
    else stay ``double``. Columns without a value become ``tinyint``.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, _INTEGRAL + _FLOATING)]
    if not fields:
        return {}
    found = df.agg(*[_statistics(F.col(f.name), f.dataType).alias(f.name) for f in fields]).first()
    return {f.name: _narrowest(*found[f.name]) for f in fields}


def numeric_profile(df: DataFrame) -> DataFrame:
    """:func:`narrow_types` as rows: column_name and narrowest."""
    return df.sparkSession.createDataFrame(list(narrow_types(df).items()), "column_name string, narrowest string")


def narrow(df: DataFrame, profile: dict[str, str] | None = None) -> DataFrame:
    """``df`` with every integer and floating column cast to its narrowest lossless type."""
    profile = narrow_types(df) if profile is None else profile
    return df.select(*[F.col(c).cast(profile[c]).alias(c) if c in profile else F.col(c) for c in df.columns])
