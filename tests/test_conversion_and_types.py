"""Rides after campaign links against a plain pairing, and narrow types of odd values."""

import datetime as dt
import random

import pytest

from fleetledger.operators.profile import narrow, narrow_types
from fleetledger.plans import links
from tests.test_plans import FORBIDDEN, plan


@pytest.mark.parametrize("hours", [1, 24, 72])
def test_conversion_equals_pairing(spark, hours):
    rng = random.Random(hours)
    start = dt.datetime(2025, 8, 1)
    step = dt.timedelta(minutes=30)
    # One busy account, exact period borders and equal times.
    clicks = [(k, rng.choice([1, 1, 1, 2, 3]), start + step * rng.randrange(600)) for k in range(400)]
    rides = [(rng.choice([1, 2, 4, None]), start + step * rng.randrange(900)) for _ in range(60)] + [(2, None)]
    got = links.with_following_ride(
        spark.createDataFrame(clicks, "link_id long, account_id long, clicked_utc timestamp_ntz"),
        spark.createDataFrame(rides, "account_id long, created_utc timestamp_ntz"), hours,
    ).collect()
    assert len(got) == len(clicks)
    limit = dt.timedelta(hours=hours)
    for row in got:
        assert row.converted == any(a == row.account_id and t and row.clicked_utc <= t < row.clicked_utc + limit for a, t in rides)


def test_conversion_never_pairs_clicks_and_rides(spark, data_root, capsys):
    text = plan(links.run_campaign_ride_conversion(spark, str(data_root / "sf0.001")), capsys)
    for bad in FORBIDDEN:
        assert bad not in text


def test_narrow_types_lose_nothing(spark):
    nan, inf = float("nan"), float("inf")
    cases = {
        "small": ([1.0, 200.0, None], "smallint"), "half": ([0.5, None, 2.0], "float"), "tenth": ([0.1, 1.0, 2.0], "double"),
        "zero": ([-0.0, 0.0, 1.0], "tinyint"), "nan": ([nan, 1.0, 2.0], "float"), "inf": ([inf, -inf, 1.0], "float"),
        "nan_tenth": ([nan, 0.1, 1.0], "double"), "none": ([None, None, None], "tinyint"), "large": ([2.0**63, 1.0, 0.0], "float"),
        "long": ([-(2.0**63), 1.0, 0.0], "bigint"), "huge": ([1e300, 1.0, 0.0], "double"), "odd": ([2.0**53 - 1, 1.0, 0.0], "bigint"),
    }
    rows = list(zip(*(values for values, _ in cases.values()), strict=True))
    table = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in cases))
    assert narrow_types(table) == {name: kind for name, (_, kind) in cases.items()}
    for before, after in zip(table.collect(), narrow(table).collect(), strict=True):
        assert all(a == b or (a != a and b != b) for a, b in zip(before, after, strict=True))
    assert narrow_types(table.filter("false")) == dict.fromkeys(cases, "tinyint")


def test_parameters_take_the_type_of_their_default():
    from fleetledger.__main__ import typed

    assert typed("5", 20) == 5 and typed("Franchise, Own", ("Franchise",)) == ("Franchise", "Own") and typed("2025-08-01", None) == "2025-08-01"
