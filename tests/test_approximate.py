"""Approximate jobs stay within their stated error against exact computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trackwell.plans import marts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_users_estimates(spark, sf001, folder):
    tables = sf001.replace("sf0.01", folder)
    approx = marts.active_users_approx(spark, tables)
    exact = (marts.stg_daily_activity(spark, tables)
             .groupBy(F.col("activity_date").alias("metric_date"))
             .agg(F.count_distinct("user_id").alias("exact")))
    rows = approx.join(exact, approx.metric_date.eqNullSafe(exact.metric_date)).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        if r.exact <= 100:
            assert r.approx_users == r.exact
        else:
            assert abs(r.approx_users - r.exact) <= 0.05 * r.exact


def test_approximate_quartiles_are_near_neighbours(spark, sf001):
    approx = {r.activity_date: r for r in marts.cohort_trend_approx(spark, sf001).collect()}
    exact = {r.activity_date: r for r in marts.cohort_trend(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    rows = marts.cohort_rows(spark, sf001).select("activity_date", "steps_pct_of_baseline")
    values: dict = {}
    for r in rows.collect():
        values.setdefault(r.activity_date, []).append(r.steps_pct_of_baseline)
    for day, got in approx.items():
        assert (got.active_users, got.pct_users_below_0_8) == \
            (exact[day].active_users, exact[day].pct_users_below_0_8)
        ordered = sorted(values[day])
        n = len(ordered)
        for q, name in [(0.25, "p25"), (0.5, "median_pct"), (0.75, "p75")]:
            value = getattr(got, name)
            positions = [i for i, v in enumerate(ordered) if v == value]
            assert positions, (day, name)
            target = (n - 1) * q
            assert min(abs(p - target) for p in positions) <= max(1.0, 0.01 * n)
