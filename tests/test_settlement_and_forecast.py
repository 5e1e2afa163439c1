"""Refunds against a plain ledger kept by hand, and forecasts against simple ones."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fleetledger.plans import forecast
from fleetledger.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_forecast_is_about_as_good_as_the_better_simple_one(spark, data_root, tables):
    metrics = read_table(spark, str(data_root / tables), "oper_metrics")
    found = forecast.vendor_ride_forecast(metrics).collect()
    rides = {(r.VendorId, r.dt): r.n for r in metrics.groupBy("VendorId", "dt").agg(F.coalesce(F.sum("PaidRides"), F.lit(0)).alias("n")).collect()}
    first, last = metrics.agg(F.min("dt"), F.max("dt")).first()
    vendors = {v for v, _ in rides if v is not None}
    assert len(found) == 14 * len(vendors) and all(r.forecast >= 0 for r in found)
    week_ago = last - dt.timedelta(days=7)
    span = (week_ago - first).days + 1
    mean = {v: sum(rides.get((v, first + dt.timedelta(days=k)), 0) for k in range(span)) / span for v in vendors}
    error = [0.0, 0.0, 0.0]
    for row in found:
        if row.dt > last:
            assert row.actual is None
            continue
        assert row.actual == rides.get((row.VendorId, row.dt), 0)
        for k, guess in enumerate((row.forecast, mean[row.VendorId], rides.get((row.VendorId, row.dt - dt.timedelta(days=7)), 0))):
            error[k] += (guess - row.actual) ** 2
    assert error[0] <= 1.1 * min(error[1:])
    assert forecast.vendor_ride_forecast(metrics.filter("false")).count() == 0
