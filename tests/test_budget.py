"""Request budgets against a sequential Python scan."""

import datetime as dt

from brute import read

from placeyard.operators import budget
from placeyard.plans import budget as budget_plans


def sequential(rows, cap, window):
    """(request_id -> (period_start, admitted)) by scanning each key's requests in order."""
    out, by_key = {}, {}
    for rid, key, ts in rows:
        by_key.setdefault(key, []).append((ts, rid))
    for key, items in by_key.items():
        start, used = None, 0
        for ts, rid in sorted(items):
            if start is None or ts > start + window:
                start, used = ts, 0
            admitted = used < cap
            used += admitted
            out[rid] = (start, admitted)
    return out


def test_periods_restart_after_window_and_cap(spark):
    base = dt.datetime(2025, 1, 1, 9)
    days = [0, 1, 2, 30, 31, 60, 61, 62]
    rows = [(i, "k", base + dt.timedelta(days=d), "search") for i, d in enumerate(days)]
    # A repeated log line of request 0, made up for the test.
    df = spark.createDataFrame(rows + [rows[0]], "request_id long, budget_key string, ts timestamp_ntz, kind string")
    got = {r.request_id: r.admitted for r in budget.admit(df, cap=2, window_days=30).collect()}
    assert sorted(days[i] for i, ok in got.items() if ok) == [0, 1, 31, 60, 62]


def test_admission_matches_sequential_scan(spark, sf001):
    log = read(sf001, "api_requests").drop_duplicates("request_id")
    rows = [(r.request_id, r.budget_key, r.ts) for r in log.itertuples(index=False)]
    for cap, days in [(50, 7), (4000, 30)]:
        expected = sequential(rows, cap, dt.timedelta(days=days))
        from placeyard.sources import inputs

        got = budget.admit(inputs.read_requests(spark, sf001), cap, days).collect()
        assert len(got) == len(expected)
        for r in got:
            start, admitted = expected[r.request_id]
            assert (r.period_start, r.admitted) == (start.to_pydatetime(), admitted), r


def test_usage_and_heavy_keys(spark, odd):
    log = read(odd, "api_requests").drop_duplicates("request_id")
    usage = budget_plans.request_usage_by_period(spark, odd).collect()
    assert sum(r.sent for r in usage) == len(log)
    assert all(r.sent == r.admitted + r.refused for r in usage)
    counts = log.groupby("budget_key").size()
    heavy = {r.budget_key: r.est for r in budget_plans.heavy_budget_keys(spark, odd).collect()}
    total = len(log)
    for key, n in counts.items():
        if n >= 0.05 * total:
            assert abs(heavy[key] - n) <= 0.01 * total
        if n < 0.04 * total:
            assert key not in heavy
