"""Hand-worked partner KPIs, message fields, routing and outbox for one day."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.plans import partners
from fleetledger.sources.tables import PartnerInputs

D = Decimal
DAY = dt.date(2025, 6, 19)


@pytest.fixture(scope="module")
def inputs(spark):
    om = spark.createDataFrame(
        [
            (DAY, "Alpha", "north_1", 1000, 800, 600, 100, 400, D("10000.25"), D("8000.25"), D(1500), D(500)),
            (DAY, "Alpha", "north_1", 500, 200, 150, 100, 100, D("2344.25"), D("2344.25"), D(0), D(0)),
            (DAY, "Alpha", "south", 10, 0, 0, 0, 0, D(0), D(0), D(0), D(0)),
            (DAY, "Beta", "east", 5, 5, 5, 0, 0, D(0), D(0), D(0), D(0)),
            (DAY, None, "west", 1, 1, 1, 1, 1, D(10), D(10), D(0), D(0)),
        ],
        schemas.OPER_METRICS,
    )
    mp = spark.createDataFrame(
        [(DAY, "north_1", D(100)), (DAY, "north_1", D("55.5")), (DAY, "south", D(50)),
         (DAY, "ghost", D(999)), (DAY, None, D(7))],
        schemas.MINUTE_PASS,
    )
    rec = spark.createDataFrame(
        [(1, "Alpha", -101, 1), (2, "Beta", -102, 1), (3, "Alpha", -103, 1), (4, "Gamma", -104, 1), (5, "Alpha", -105, 0)],
        schemas.RECIPIENTS,
    )
    return PartnerInputs(om, mp, rec)


def test_kpis(inputs):
    k = {r.VendorId: r for r in partners.partner_kpis(inputs.oper_metrics, inputs.minute_pass).collect()}
    assert set(k) == {"north_1", "south", "east", "west"}
    n = k["north_1"]
    assert (n.GMVMinutePass_RUB, n.GMVTotal_RUB) == (D("155.50"), D("12500.00"))
    assert (n.rides_by_oper, n.rides_by_user, n.gmv_by_oper, n.avail_by_oper) == (0.5, 2.5, 12.5, 0.75)
    s = k["south"]
    assert (s.GMVMinutePass_RUB, s.rides_by_oper, s.rides_by_user, s.gmv_by_oper) == (D("50.00"), None, None, None)
    e = k["east"]
    assert (e.rides_by_oper, e.rides_by_user, e.gmv_by_oper, e.avail_by_oper) == (0.0, None, 0.0, 1.0)
    assert k["west"].CompanyName is None and k["west"].GMVTotal_RUB == D("10.00")


def test_rounding_rules(spark):
    df = spark.createDataFrame([(D("2.50"), 2.675, D("-12344.50"))], "m decimal(18,2), r double, n decimal(18,2)")
    from fleetledger.functions.numbers import format_grouped

    got = df.select(format_grouped(F.col("m"), 0), format_grouped(F.col("r"), 2), format_grouped(F.col("n"), 0)).first()
    assert tuple(got) == ("2", "2.67", "-12 344")


def test_period_label(spark, inputs):
    om = inputs.oper_metrics.unionByName(inputs.oper_metrics.withColumn("dt", F.lit(dt.date(2025, 6, 21))))
    got = {r.VendorId: r for r in partners.partner_digest_period(om, inputs.minute_pass).collect()}
    assert got["north_1"].date_label == "2025-06-19 - 2025-06-21"
    assert got["north_1"].GMVMinutePass_RUB == D("155.50")
    assert got["north_1"].Total_bikespark == 3000
