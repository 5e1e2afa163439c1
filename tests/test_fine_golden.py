"""Hand-worked fine report for one business day, covering the boundary rules."""

import datetime as dt
from decimal import Decimal

import pytest

from fleetledger import schemas
from fleetledger.plans import fines
from fleetledger.sources.tables import FineInputs

D = Decimal
T = dt.datetime


@pytest.fixture(scope="module")
def golden(spark):
    orgs = spark.createDataFrame(
        [("V1", "a1", "Alpha", "Franchise", "v1"), ("V2", "b2", "Beta", "Own", "v2"),
         ("V3", "c3", "Gamma", "Own", "v3"), ("V1", "a1", "Alpha", "Franchise", "v1")],
        schemas.ORGS,
    )
    docs = spark.createDataFrame(
        [("a1", "A", ("0012345678", None, None), T(2024, 1, 1)), ("c3", "C", (None, None, None), T(2024, 1, 1))],
        schemas.VENDOR_DOCS,
    )
    currency = spark.createDataFrame([("ru-RU", "RU")], schemas.CURRENCY)
    country = spark.createDataFrame([("RU", "Russia")], schemas.COUNTRY)
    locations = spark.createDataFrame([(1, "Moscow"), (2, "Sochi")], schemas.LOCATIONS)
    rides = spark.createDataFrame(
        [
            (1, 1, T(2024, 10, 3, 10), 1, T(2024, 10, 3, 10)),
            (2, 2, T(2024, 10, 4, 8), 1, T(2024, 10, 4, 8)),
            (3, 2, T(2024, 10, 4, 11), 2, T(2024, 10, 4, 11)),
            (4, 3, T(2024, 10, 4, 7), 1, T(2024, 10, 4, 7)),
            (5, 3, T(2024, 10, 4, 8), 99, T(2024, 10, 4, 8)),
            (6, 4, T(2024, 10, 4, 9), 1, T(2024, 10, 4, 9)),
            (7, 5, T(2024, 10, 1), 1, T(2024, 10, 1)),
            (8, 6, T(2024, 10, 1), 1, T(2024, 10, 1)),
            (9, 7, T(2024, 10, 1), 2, T(2024, 10, 1)),
            (9, 7, T(2024, 10, 1), 2, T(2024, 10, 1)),
            (10, None, T(2024, 10, 1), 1, T(2024, 10, 1)),
        ],
        schemas.RIDES,
    )
    L = T(2024, 10, 5, 1)
    fine = "штраф"
    payments = spark.createDataFrame(
        [
            (1, 1, T(2024, 10, 3, 21), "V1", fine, "ru-RU", None, D(30), D(30), D(70), None, None, L),
            (2, 2, T(2024, 10, 4, 9), "V1", fine, "ru-RU", None, D(500), D(200), None, None, None, L),
            (3, 2, T(2024, 10, 4, 12), "V1", fine, "ru-RU", None, D(-5), None, D(50), None, None, L),
            (4, 3, T(2024, 10, 4, 9), "V1", fine, None, "ru-RU", None, None, None, D(10), D(5), L),
            (5, 4, T(2024, 10, 4, 9), "V1", fine, "ru-RU", None, D(0), D(11), None, None, None, L),
            (6, 5, T(2024, 10, 4, 21), "V1", fine, "ru-RU", None, D(0), D(12), None, None, None, L),
            (7, 5, T(2024, 10, 4, 10), "V1", "Штраф", "ru-RU", None, D(0), D(13), None, None, None, L),
            (8, 6, T(2024, 10, 4, 10), "V2", fine, "ru-RU", None, D(0), D(14), None, None, None, L),
            (9, 7, T(2024, 10, 4, 10), "V3", fine, "xx-XX", None, D(100), D(40), None, None, None, L),
            # a repeated row and rows that can never match
            (9, 7, T(2024, 10, 4, 10), "V3", fine, "xx-XX", None, D(100), D(40), None, None, None, L),
            (10, None, T(2024, 10, 4, 10), "V1", fine, "ru-RU", None, D(0), D(1), None, None, None, L),
            (11, 1, T(2024, 10, 4, 10), "V1", None, "ru-RU", None, D(0), D(1), None, None, None, L),
            (12, 1, None, "V1", fine, "ru-RU", None, D(0), D(1), None, None, None, L),
        ],
        schemas.PAYMENTS,
    )
    return FineInputs(payments, rides, orgs, currency, country, locations, docs)


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_order)


def test_default_report(golden):
    got = rows(fines.fine_report(golden, "2024-10-04", "2024-10-05"))
    assert got == sorted([
        ("2024-10-04", "Russia", "Moscow", "V1", "Alpha", "0012345678", "ru-RU", "штраф", 2, 2, D("100.00"), D("30.00"), D("15.00")),
        ("2024-10-04", "Russia", "Sochi", "V1", "Alpha", "0012345678", "ru-RU", "штраф", 1, 1, D("50.00"), D("0.00"), D("0.00")),
        ("2024-10-04", None, "Sochi", "V3", "Gamma", None, "xx-XX", "штраф", 1, 1, D("40.00"), D("40.00"), D("0.00")),
    ], key=_order)


def test_every_fine_grain(golden):
    got = {r["City"]: r for r in fines.fine_report(golden, "2024-10-04", "2024-10-05", grain="payment").collect()}
    moscow = got["Moscow"]
    assert (moscow.Transactions, moscow.Users, moscow.Fine, moscow.GMV, moscow.Compensation) == (
        3, 3, D("300.00"), D("230.00"), D("15.00"))


def test_unicode_fold_adds_capitalised_comment(golden):
    got = rows(fines.fine_report(golden, "2024-10-04", "2024-10-05", fold="unicode"))
    assert ("2024-10-04", "Russia", "Moscow", "V1", "Alpha", "0012345678", "ru-RU", "Штраф",
            1, 1, D("13.00"), D("0.00"), D("0.00")) in got
    assert len(got) == 4


def test_dropped_fines_cover_the_rest(golden):
    dropped = {r.payment_id: r.reason for r in fines.dropped_fines(golden, "2024-10-04", "2024-10-05").collect()}
    assert dropped == {2: "not_latest", 5: "no_ride", 8: "no_document", 10: "no_ride"}
    all_fines = {r.payment_id for r in fines.fine_payments(golden.payments, "2024-10-04", "2024-10-05").collect()}
    assert all_fines == {1, 2, 3, 4, 5, 8, 9, 10}


def test_fine_payments_bounds_and_fold(golden):
    got = {r.payment_id for r in fines.fine_payments(golden.payments, "2024-10-04", "2024-10-05").collect()}
    assert 1 in got and 6 not in got and 7 not in got and 11 not in got and 12 not in got
    uni = {r.payment_id for r in fines.fine_payments(golden.payments, "2024-10-04", "2024-10-05", "unicode").collect()}
    assert got < uni and 7 in uni


def test_latest_ride_is_strictly_earlier(golden):
    got = {r.payment_id: r for r in fines.fine_latest_ride(golden, "2024-10-04", "2024-10-05").collect()}
    assert 5 not in got  # ride at the same microsecond does not count
    assert got[3].order_id == 3 and got[2].order_id == 2
    assert got[4].order_id == 4  # the later ride's city is unknown
    assert all(r.ride_utc < r.paid_utc for r in got.values())


def test_money_rules(spark, golden):
    got = {r.payment_id: r for r in fines.payment_money_totals(golden.payments).collect()}
    assert got[1].covered == D("30.00") and got[1].debit == D("100.00")
    assert got[3].covered == D("0.00")
    assert got[4].credit == D("15.00") and got[4].balance == D("0.00")
    neg = spark.createDataFrame(
        [(1, 1, T(2024, 1, 1), "V", "x", None, None, D(10), D(-3), None, None, None, T(2024, 1, 1))], schemas.PAYMENTS
    )
    assert fines.payment_money_totals(neg).first().covered == D("-3.00")


def test_incremental_match_equals_full_history(spark, data_root):
    from dataclasses import replace

    from fleetledger.functions import dates as D
    from pyspark.sql import functions as F

    inputs = FineInputs.load(spark, str(data_root / "sf0.001"))
    lo, hi = fines.business_date_span(inputs.payments)
    day = lo + (hi - lo) / 2
    state = fines.latest_known_ride_state(inputs.rides, inputs.locations, day)
    cutoff = D.ts_literal(D.business_day_start(day))
    recent = replace(inputs, rides=inputs.rides.filter(F.col("created_utc") >= cutoff))
    day_fines = fines.fines_in_range(inputs.payments, day, D.next_day(day))
    incremental = fines.attach_inn(
        fines.report_from_fines(day_fines, recent, D.next_day(day), ride_state=state), inputs.vendor_docs
    )
    full = fines.fine_report(inputs, day, D.next_day(day))
    assert rows(incremental) == rows(full) and len(rows(full)) > 0


def test_range_equals_days_and_layout_does_not_matter(spark, data_root):
    from dataclasses import replace

    from fleetledger.functions import dates as D

    inputs = FineInputs.load(spark, str(data_root / "sf0.001"))
    lo, _ = fines.business_date_span(inputs.payments)
    hi = lo + dt.timedelta(days=10)
    whole = rows(fines.fine_report(inputs, lo, hi))
    by_day = []
    day = lo
    while day < hi:
        by_day += rows(fines.fine_report(inputs, day, D.next_day(day)))
        day = D.next_day(day)
    assert sorted(by_day, key=_order) == whole
    shuffled = replace(
        inputs,
        payments=inputs.payments.repartition(7),
        rides=inputs.rides.repartition(5, "city_id"),
        orgs=inputs.orgs.unionByName(inputs.orgs),
    )
    assert rows(fines.fine_report(shuffled, lo, hi)) == whole
