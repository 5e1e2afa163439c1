"""Month periods, link splitting and numeric type profiles."""

import datetime as dt

from pyspark.sql import functions as F

from fleetledger.functions import dates, urls
from fleetledger.operators.profile import integer_profile, numeric_profile


def test_periods():
    assert dates.month_to_date("2024-03-10") == (dt.date(2024, 3, 1), dt.date(2024, 3, 11))
    assert dates.last_month("2024-03-10") == (dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    assert dates.half_month("2024-03-10") == (dt.date(2024, 3, 1), dt.date(2024, 3, 16))
    assert dates.half_month("2025-09-20") == (dt.date(2025, 9, 1), dt.date(2025, 9, 16))
    assert dates.last_month("2025-01-05") == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))


def test_period_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 10),)], "d date")
    got = df.select(
        dates.in_month_to_date(F.lit(dt.date(2024, 3, 1)), F.col("d")),
        dates.in_last_month(F.lit(dt.date(2024, 2, 29)), F.col("d")),
        dates.in_half_month(F.lit(dt.date(2024, 3, 16)), F.col("d")),
    ).first()
    assert tuple(got) == (True, True, False)


def test_url_split(spark):
    rows = [
        (1, "http://h/p?a=1&b=x=y&a=2"),
        (2, "http://h/p"),
        (3, "http://h/p?x"),
        (4, "http://h/p?a=1?b=2"),
        (5, ""),
        (6, None),
        (7, "http://h/p?a=1&&b=2"),
        (8, " http://h/p?utm_source=PUSH&e=#frag "),
    ]
    df = spark.createDataFrame(rows, "id long, url string")
    got = {
        r.id: r
        for r in df.select(
            "id",
            urls.link_is_valid(F.col("url")).alias("valid"),
            urls.link_root(F.col("url")).alias("root"),
            urls.link_params(F.col("url")).alias("params"),
            urls.link_param(F.col("url"), "utm_source").alias("src"),
        ).collect()
    }
    assert got[1].valid and got[1].root == "http://h/p"
    assert [(p.key, p.value) for p in got[1].params] == [("b", "x=y"), ("a", "2")]
    assert [got[i].valid for i in (2, 3, 4, 5, 6, 7)] == [False] * 6
    assert got[8].valid and got[8].root == " http://h/p" and got[8].src == "PUSH"
    assert [(p.key, p.value) for p in got[8].params] == [("utm_source", "PUSH"), ("e", "#frag ")]


def test_integer_profile(spark):
    df = spark.createDataFrame(
        [(-128, 128, 1, None), (127, 5, 2**31, None)], "a bigint, b bigint, c bigint, d bigint"
    )
    got = {r.column_name: r.narrowest for r in integer_profile(df, "t").collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "bigint", "d": "tinyint"}


def test_numeric_profile_is_lossless(spark):
    df = spark.createDataFrame([(1.5, 0.1, 40000.0)], "x double, y double, z double")
    got = {r.column_name: r.narrowest for r in numeric_profile(df).collect()}
    assert got == {"x": "float", "y": "double", "z": "int"}


def _split_by_rules(url):
    """Plain-Python statement of the link rules, for comparison."""
    if url is None or url.count("?") != 1:
        return False, None, None
    root, query = url.split("?")
    pieces = query.split("&")
    if any("=" not in p for p in pieces):
        return False, None, None
    last = {}
    for p in pieces:
        k, v = p.split("=", 1)
        last.pop(k, None)
        last[k] = v
    return True, root, sorted(last.items())


def test_url_split_matches_rules_on_random_links(spark):
    import random

    rng = random.Random(11)
    alphabet = ["a", "b", "k", "=", "&", "?", "#", " ", "%2F", "x=y", "utm_source", "Б"]
    urls_ = [None, ""] + ["http://h/p" + "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls_)], "id long, url string")
    got = df.select(
        "id",
        urls.link_is_valid(F.col("url")).alias("valid"),
        urls.link_root(F.col("url")).alias("root"),
        urls.link_params(F.col("url")).alias("params"),
    ).collect()
    for r in got:
        valid, root, params = _split_by_rules(urls_[r.id])
        assert r.valid == valid, urls_[r.id]
        assert r.root == root, urls_[r.id]
        if valid:
            assert sorted((p.key, p.value) for p in r.params) == params, urls_[r.id]
