"""Physical plans: filters reach the scan, only needed columns are read, and no
Python evaluation or pair-producing join appears between fact tables."""

import re

import pytest

from fleetledger.plans import fines, links
from fleetledger.sources.tables import FineInputs, read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.001")


def test_business_date_bounds_are_pushed(spark, base, capsys):
    text = plan(fines.fine_report(FineInputs.load(spark, base), "2025-08-01", "2025-08-10"), capsys)
    assert "GreaterThanOrEqual(created_utc,2025-07-31T21:00)" in text
    assert "LessThan(created_utc,2025-08-09T21:00)" in text
    for bad in FORBIDDEN:
        assert bad not in text


def test_only_needed_columns_are_read(spark, base, capsys):
    text = plan(fines.fine_payments(read_table(spark, base, "payments"), "2025-08-01", "2025-08-10"), capsys)
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("loaded_utc" not in s and "debit_bonus" not in s for s in schemas)


def test_as_of_never_partitions_by_account_alone_for_events(spark, base, capsys):
    text = plan(fines.fine_latest_ride(FineInputs.load(spark, base)), capsys)
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", text)
    # the event-level window is keyed by (account, hour) and ordered by time; the
    # only window keyed by account alone runs over per-hour summaries
    in_bucket = [s for s in specs if re.match(r"account_id#\d+L, _asof_bucket#\d+, _asof_time", s)]
    by_account = [s for s in specs if re.match(r"account_id#\d+L, _asof_bucket#\d+ ASC", s)]
    assert in_bucket and by_account
    assert len(specs) == len(in_bucket) + len(by_account)
