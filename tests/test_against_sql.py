"""Each query against its plain-SQL statement in DuckDB over the same tables,
on the sf0.01 tables and on the small copy with nulls, repeats and repeated keys."""

import pytest

from fleetledger.plans import (
    dashboards,
    links,
)
from fleetledger.plans import sql_text as Q
from tests.helpers import duck_over

LAST = Q.LAST_PAYMENT_DATE


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    base = data_root / request.param
    if not base.exists():
        base = data_root.parent / request.param
    if not base.exists():
        pytest.skip(f"no {request.param} tables")
    return str(base), duck_over(base)


def test_approximate_counts_within_ten_percent(spark, tables):
    base, con = tables
    est = {(r.business_date, r.city_id): r.riders_est for r in dashboards.run_daily_riders_approx(spark, base).collect()}
    exact = con.sql(
        "SELECT CAST(created_utc + INTERVAL 3 HOUR AS DATE) d, city_id, count(DISTINCT account_id) n "
        "FROM rides WHERE created_utc IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(est) == len(exact)
    for d, city, n in exact:
        assert abs(est[(d, city)] - n) <= 0.1 * n
    est = {(r.business_date, r.vendor_key): r.accounts_est for r in dashboards.run_fine_users_approx(spark, base).collect()}
    exact = con.sql(
        f"SELECT CAST(created_utc + INTERVAL 3 HOUR AS DATE) d, vendor_key, count(DISTINCT account_id) n "
        f"FROM payments WHERE {Q.fine_test()} AND {Q.business_range()} GROUP BY ALL"
    ).fetchall()
    assert len(est) == len(exact)
    for d, vendor, n in exact:
        assert abs(est[(d, vendor)] - n) <= 0.1 * n
