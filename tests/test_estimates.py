"""Approximate queries stay inside their stated error bounds."""

import math

from comparing import duck
from eventloom import catalog as c
from eventloom.plans.models import EVENTS_SQL

REAL = ", er AS (SELECT *, nullif(account_id, '') AS ra, nullif(device_id, '') AS rd FROM ev)\n"


def test_daily_distinct_persons_within_bounds(spark, sf001):
    exact = dict(duck(sf001).execute(EVENTS_SQL + """
        SELECT CAST(created_at AS DATE), count(DISTINCT person_id) FROM ev
        WHERE created_at IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["day"]: r["persons_estimate"] for r in c.approx_daily_distinct_persons(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = 0
    for day, n in exact.items():
        err = abs(got[day] - n)
        if n < 100:
            assert err == 0
        assert err <= 0.05 * n
        close += err <= 0.02 * n
    assert close >= 0.9 * len(exact)


def test_account_quantiles_within_one_percent_of_rank(spark, sf001):
    counts = sorted(r[0] for r in duck(sf001).execute(EVENTS_SQL + REAL + """
        SELECT count(*) FROM er WHERE ra IS NOT NULL GROUP BY ra""").fetchall())
    n = len(counts)
    got = c.approx_account_event_quantiles(spark, sf001).collect()[0]
    assert got["accounts"] == n and got["max"] == counts[-1]
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(counts) if x == got[col]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_complete_and_tight(spark, sf001):
    rows = duck(sf001).execute(EVENTS_SQL + REAL + """
        SELECT ra, count(*) FROM er WHERE ra IS NOT NULL GROUP BY ra""").fetchall()
    total = duck(sf001).execute(EVENTS_SQL + "SELECT count(*) FROM ev").fetchall()[0][0]
    exact = dict(rows)
    got = {r["account_id"]: r["events"] for r in c.heavy_hitter_accounts(spark, sf001).collect()}
    assert {a for a, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[a] >= 0.009 * total for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * total for a in got)


def test_devices_per_account_within_bound(spark, sf001):
    exact = dict(duck(sf001).execute(EVENTS_SQL + REAL + """
        SELECT ra, count(DISTINCT rd) FROM er WHERE ra IS NOT NULL GROUP BY ra""").fetchall())
    got = {r["account_id"]: r["devices_estimate"] for r in c.approx_distinct_devices_per_account(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[a] - n) <= max(1, 0.05 * n) for a, n in exact.items())
