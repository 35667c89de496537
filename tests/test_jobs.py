"""Each job against its brute-force Python statement, on the sf0.01 tables and on the odd-row copy."""

from __future__ import annotations

import bisect
import datetime
from collections import defaultdict

import pytest

from migrascope.plans import  chain, fidelity, files, status
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_psnr_quantiles_within_rank_tolerance(spark, data_root, folder):
    """Counts are exact; each quantile's rank among the day's sorted values is within 1% of n."""
    base = f"{data_root}/{folder}"
    want = brute.psnr_values_by_day(base)
    got = {r["day"]: r for r in fidelity.psnr_quantiles(spark, base).collect()}
    assert set(got) == set(want)
    for day, values in want.items():
        row, n = got[day], len(values)
        assert row["n"] == n
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            v = row[col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, f"{day} {col}={v} is not one of the values"
            exact = q * n
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1, (day, col, v, lo, hi, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_latency_profile_within_rank_tolerance(spark, data_root, folder):
    """Counts and maxima are exact; each percentile's rank is within 1% of n of the exact rank."""
    base = f"{data_root}/{folder}"
    want = defaultdict(list)
    for r in brute.stage_latency(base).itertuples(index=False):
        want[r.stage_no].append(r.seconds)
    got = {r["stage_no"]: r for r in chain.stage_latency_profile(spark, base).collect()}
    assert set(got) == set(want)
    for stage_no, values in want.items():
        values.sort()
        row, n = got[stage_no], len(values)
        assert row["n"] == n and row["max_seconds"] == values[-1]
        for q, col in [(0.5, "p50"), (0.95, "p95")]:
            lo, hi = bisect.bisect_left(values, row[col]), bisect.bisect_right(values, row[col])
            assert lo < hi and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (stage_no, col, row[col], lo, hi, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_lag_daily(spark, data_root, folder):
    """Counts and maxima are exact; each delay percentile's rank is within 1% of n of the exact rank."""
    base = f"{data_root}/{folder}"
    seen, days = set(), defaultdict(list)
    for r in brute.table(base, "status_messages"):
        if r["msg_id"] in seen:
            continue
        seen.add(r["msg_id"])
        delay = (r["arrived_at"] - r["sent_at"]).total_seconds()
        days[r["sent_at"].astimezone(datetime.timezone.utc).date()].append(delay)
    got = {r["day"]: r for r in status.arrival_lag_daily(spark, base).collect()}
    assert set(got) == set(days)
    for day, values in days.items():
        values.sort()
        row, n = got[day], len(values)
        assert row["messages"] == n and row["late"] == sum(v > 3600 for v in values)
        assert abs(row["max_delay"] - values[-1]) < 1e-6
        for q, col in [(0.5, "p50_delay"), (0.95, "p95_delay")]:
            lo = bisect.bisect_left(values, row[col] - 1e-6)
            hi = bisect.bisect_right(values, row[col] + 1e-6)
            assert lo < hi and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (day, col, row[col], lo, hi, n)
