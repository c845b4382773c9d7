"""Plan shape of the marts, and more hand-built cases for joins, keys and landing.

All rows and file bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trackwell.operators import daily, ingest, quality, staging
from trackwell.plans import marts

D = dt.date


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_use_no_python_udf_and_baselines_use_group_limit(spark, sf0001):
    for job in (marts.stg_daily_activity, marts.daily_user_summary, marts.daily_health_metrics,
                marts.user_baseline_activity, marts.user_activity_deviation,
                marts.activity_volume_anomaly, marts.sleep_only_days):
        text = _plan_text(job(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__
    baseline_plan = marts.user_baseline_activity(spark, sf0001)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "WindowGroupLimit" in baseline_plan


def _raw_activity(spark, rows):
    cols = ["Id", "ActivityDate", "TotalSteps", "TotalDistance", "VeryActiveMinutes",
            "FairlyActiveMinutes", "LightlyActiveMinutes", "SedentaryMinutes", "Calories",
            "source_file"]
    return spark.createDataFrame([r + ("1",) * 5 + ("f.csv",) for r in rows],
                                 ", ".join(f"{c} string" for c in cols))


def _raw_sleep(spark, rows):
    return spark.createDataFrame(
        [r + ("s.csv",) for r in rows],
        "Id string, SleepDay string, TotalSleepRecords string, TotalMinutesAsleep string, "
        "TotalTimeInBed string, source_file string")


def test_duplicate_user_day_and_unmatched_days(spark):
    activity = staging.stage_activity(_raw_activity(spark, [
        ("1", "1/20/2026", "100", "1"), ("1", "1/20/2026", "200", "1"),
        ("1", "1/21/2026", "50", "1")]))
    sleep = staging.stage_sleep(_raw_sleep(spark, [
        ("1", "1/20/2026 12:00:00 AM", "1", "400", "450"),
        ("1", "1/22/2026 12:00:00 AM", "1", "300", "320")]))
    uda = daily.user_daily_activity(activity)
    assert uda.count() == 3
    assert [tuple(r) for r in quality.unique_violations(uda, "user_day_id").collect()] == \
        [("1-2026-01-20", 2)]
    summary = {r.activity_date: r for r in daily.daily_user_summary(activity, sleep).collect()}
    assert set(summary) == {D(2026, 1, 20), D(2026, 1, 21)}
    assert summary[D(2026, 1, 20)].total_steps == 300
    assert summary[D(2026, 1, 20)].total_minutes_asleep == 400
    assert summary[D(2026, 1, 21)].total_minutes_asleep is None
    only = daily.sleep_only_days(activity, sleep).collect()
    assert [(r.sleep_date, r.sleep_rows, r.total_minutes_asleep) for r in only] == \
        [(D(2026, 1, 22), 1, 300)]


def _drop(spark, files):
    stamp = dt.datetime(2026, 7, 1)
    return spark.createDataFrame(
        [(f"/drop/{name}", name, stamp, len(body), body) for name, body in files],
        "path string, file_name string, modified_at timestamp, length bigint, content binary")


HEADER = (b"Id,ActivityDate,TotalSteps,TotalDistance,VeryActiveMinutes,FairlyActiveMinutes,"
          b"LightlyActiveMinutes,SedentaryMinutes,Calories\n")


def _actions(plan) -> dict:
    return {r.file_name: r.action for r in plan.collect()}


def test_pending_loads_ignores_status_and_counts_records(spark):
    drop = _drop(spark, [("sleep_x.csv", b"Id,SleepDay\n\n1,a\n2,b\n"),
                         ("sleep_y.csv", b"Id,SleepDay\n")])
    manifest = spark.createDataFrame(
        [("sleep_y.csv", "0" * 64, dt.datetime(2026, 1, 1), 0, "failure")],
        "source_filename string, checksum string, ingested_at timestamp, row_count bigint, "
        "status string")
    pending = {r.file_name: r.row_count for r in ingest.pending_loads(drop, manifest).collect()}
    assert pending == {"sleep_x.csv": 2, "sleep_y.csv": 0}
    everything = ingest.pending_loads(drop, manifest, use_manifest=False)
    assert everything.select(F.count("*")).first()[0] == 2


def test_marts_ignore_row_order_and_partitioning(spark, sf0001):
    from trackwell.plans.models import Models

    activity = spark.read.parquet(f"{sf0001}/activity_export.parquet")
    sleep = spark.read.parquet(f"{sf0001}/sleep_export.parquet")
    shuffled = Models(activity.repartition(5).orderBy(F.rand(3)),
                      sleep.repartition(3, "Id").orderBy(F.rand(4)))
    original = Models(activity, sleep)
    for name in ("daily_user_summary", "daily_health_metrics", "user_baseline_activity",
                 "user_activity_deviation", "activity_volume_anomaly"):
        a = sorted(map(repr, getattr(original, name).collect()))
        b = sorted(map(repr, getattr(shuffled, name).collect()))
        assert a == b, name
