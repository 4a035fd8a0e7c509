"""Approximate reports against exact computations on the same tables."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from auditlake.operators import activity
from auditlake.plans import events


def test_approx_daily_users_within_error_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = events.event_lines(spark, root)
    exact = {(r.site_luid, r.day): (r.events, r.users) for r in
             activity.site_events(lines).groupBy("site_luid", F.to_date("event_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user").alias("users")).collect()}
    approx = {(r.site_luid, r.day): (r.events, r.approx_users) for r in events.daily_active_users_approx(spark, root).collect()}
    assert set(exact) == set(approx)
    within = 0
    for k, (n, users) in exact.items():
        assert approx[k][0] == n
        err = abs(approx[k][1] - users) / max(users, 1)
        within += err <= 0.05
        if users >= 100:
            assert err <= 0.10
    assert within >= 0.95 * len(exact)


def test_latency_quantiles_are_actual_values_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    durations = defaultdict(list)
    for r in events.view_requests_table(spark, root).where("workbookLuid is not null and duration is not null").collect():
        durations[r.workbookLuid].append(r.duration)
    for r in events.view_latency_quantiles(spark, root).collect():
        values = sorted(durations[r.workbookLuid])
        n = len(values)
        assert r.requests == n
        assert math.isclose(r.mean_ms, sum(values) / n)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile is not an actual value"
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_late_arrival_counts_match_a_direct_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = activity.site_events(events.event_lines(spark, root))
    got = {(r.event_type, r.site_luid): (r.lines, r.late) for r in events.late_arrivals(spark, root).collect()}
    site_rows = {k: v for k, v in got.items() if k[1] is not None}
    direct = {(r.event_type, r.site_luid): r.n for r in rows.groupBy("event_type", "site_luid").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {k: v[0] for k, v in site_rows.items()} == direct
    total = sum(v[0] for v in got.values())
    late = sum(v[1] for v in got.values())
    assert 0 < late < 0.2 * total
