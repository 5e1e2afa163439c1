"""Row comparison helpers shared by the tests."""

import decimal
import math
from pathlib import Path

import duckdb

TABLES = [
    "payments", "rides", "orgs", "currency", "country", "locations", "vendor_docs",
    "recipients", "ledger_sheet", "oper_metrics", "minute_pass", "app_links",
    "delivery_log", "lineitem", "events",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=_key)


def spark_rows(df):
    return normalise([r.asDict(recursive=True) for r in df.collect()], df.columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    return normalise([dict(zip(names, r)) for r in rel.fetchall()], columns)


def assert_same(spark_df, con, sql):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql, spark_df.columns)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; only expected: {only_want}"
        )


def duck_over(base: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con
