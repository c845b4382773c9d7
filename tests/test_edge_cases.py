"""Hand-computed cases for the reading rules, marts, checks and ingest decisions.

All rows here are made up for the tests: small user ids, dates and file
bodies chosen to hit one rule each.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackwell.operators import baseline, daily, ingest, quality, runs, staging, volume

D = dt.date

ACT_COLS = ["Id", "ActivityDate", "TotalSteps", "TotalDistance", "VeryActiveMinutes",
            "FairlyActiveMinutes", "LightlyActiveMinutes", "SedentaryMinutes", "Calories",
            "source_file"]


def activity(spark, rows):
    full = [tuple(list(r) + ["1"] * (9 - len(r)) + ["f.csv"]) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in ACT_COLS))


def test_integer_and_decimal_rounding(spark):
    raw = activity(spark, [("1", "1/2/2026", v, d) for v, d in
                           [("12.0", "2.675"), ("12.5", "1"), ("13.5", "-2.675"), (" 7 ", "NA")]])
    got = staging.stage_activity(raw).select("total_steps", "total_distance").collect()
    assert sorted((r[0], None if r[1] is None else float(r[1])) for r in got) == \
        [(7, None), (12, 1.0), (12, 2.68), (14, -2.68)]


def test_dates_strict_and_malformed(spark):
    raw = activity(spark, [("1", "4/2/2016"), ("2", "02/30/2026"), ("3", "001/02/2026"),
                           ("4", "junk"), ("5", "NULL"), ("6", " 01/20/2026 ")])
    staged = {r.user_id: r.activity_date for r in staging.stage_activity(raw).collect()}
    assert staged == {1: D(2016, 4, 2), 5: None, 6: D(2026, 1, 20)}
    bad = {r.Id: r.bad_columns for r in staging.activity_bad_rows(raw).collect()}
    assert bad == {"2": ["ActivityDate"], "3": ["ActivityDate"], "4": ["ActivityDate"]}


def test_sleep_clock_dates(spark):
    raw = spark.createDataFrame(
        [("1", "1/20/2026 11:59:59 pm", "1", "1", "1", "s.csv"),
         ("2", "01/20/2026", "1", "1", "1", "s.csv"),
         ("3", "13/01/2026 12:00:00 AM", "1", "1", "1", "s.csv"),
         ("4", "01/20/2026 0:00:00 AM", "1", "1", "1", "s.csv")],
        "Id string, SleepDay string, TotalSleepRecords string, TotalMinutesAsleep string, "
        "TotalTimeInBed string, source_file string")
    assert [(r.user_id, r.sleep_date) for r in staging.stage_sleep(raw).collect()] == \
        [(1, D(2026, 1, 20))]
    assert sorted(r.Id for r in staging.sleep_bad_rows(raw).collect()) == ["2", "3", "4"]


def test_staged_and_quarantined_cover_every_row(spark, odd):
    raw = spark.read.parquet(f"{odd}/activity_export.parquet")
    assert (staging.stage_activity(raw).count() + staging.activity_bad_rows(raw).count()
            == raw.count())


def test_sleep_efficiency_examples(spark):
    df = spark.createDataFrame([(1, 32), (50, 101), (10, 0), (500, 400), (None, 5)],
                               "a bigint, b bigint")
    got = [r[0] for r in df.select(daily.sleep_efficiency(F.col("a"), F.col("b"))).collect()]
    assert [None if g is None else str(g) for g in got] == \
        ["0.0313", "0.4950", None, "1.2500", None]


def _daily(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, activity_date date, total_steps int") \
        .select("user_id", "activity_date", "total_steps",
                *[F.lit(None).cast(t).alias(c) for c, t in
                  [("total_distance", "decimal(10,2)"), ("very_active_minutes", "int"),
                   ("fairly_active_minutes", "int"), ("lightly_active_minutes", "int"),
                   ("sedentary_minutes", "int"), ("calories", "int")]]) \
        .transform(daily.user_daily_activity)


def test_baseline_first_fourteen_active_days(spark):
    steps = [0, None] + [1000 * i for i in range(1, 17)]
    uda = _daily(spark, [(1, D(2026, 1, d + 1), s) for d, s in enumerate(steps)])
    base = baseline.user_baselines(uda).collect()[0]
    assert (base.baseline_start_date, base.baseline_end_date, base.baseline_active_days,
            base.baseline_steps) == (D(2026, 1, 3), D(2026, 1, 16), 14, 7500.0)
    dev = {r.activity_date: r for r in
           baseline.user_activity_deviation(uda, baseline.user_baselines(uda)).collect()}
    assert dev[D(2026, 1, 17)].steps_pct_of_baseline == 2.0
    assert dev[D(2026, 1, 17)].is_baseline_window is False
    assert dev[D(2026, 1, 3)].is_baseline_window is True


def test_baseline_even_count_and_inactive_user(spark):
    uda = _daily(spark, [(1, D(2026, 1, 1), 100), (1, D(2026, 1, 2), 0), (1, D(2026, 1, 3), 301),
                         (2, D(2026, 1, 1), 0)])
    bases = {r.user_id: r for r in baseline.user_baselines(uda).collect()}
    assert set(bases) == {1} and bases[1].baseline_steps == 200.5
    assert bases[1].baseline_active_days == 2
    dev = baseline.user_activity_deviation(uda, baseline.user_baselines(uda))
    inactive = dev.where("user_id = 2").collect()[0]
    assert inactive.baseline_steps is None and inactive.is_baseline_window is False
    zero_day = dev.where("user_id = 1 AND total_steps = 0").collect()[0]
    assert zero_day.is_baseline_window is True


def test_volume_anomaly_examples(spark):
    days = [(D(2026, 1, 1), 10), (D(2026, 1, 2), 13), (D(2026, 1, 9), 15), (D(2026, 1, 10), 8)]
    rows = [(d,) for d, n in days for _ in range(n)]
    got = volume.volume_anomalies(spark.createDataFrame(rows, "d date"), "d").orderBy("metric_date")
    got = [(r.row_count, None if r.trailing_avg_row_count is None
            else round(r.trailing_avg_row_count, 3), r.row_count_anomaly_flag) for r in got.collect()]
    assert got == [(10, None, False), (13, 10.0, False), (15, 11.5, True), (8, 12.667, True)]


def test_volume_exact_thirty_percent_is_not_flagged(spark):
    counts = [7, 7, 7, 7, 7, 7, 8, 5]  # seven counts summing to 50, then 5
    rows = [(D(2026, 1, i + 1),) for i, n in enumerate(counts) for _ in range(n)]
    last = (volume.volume_anomalies(spark.createDataFrame(rows, "d date"), "d")
            .orderBy(F.desc("metric_date")).first())
    assert last.row_count == 5 and last.row_count_anomaly_flag is False


def test_checks_bounds_and_values(spark):
    df = spark.createDataFrame([(-1,), (0,), (100000,), (100001,), (None,)], "total_steps int")
    assert quality.range_violations(df, "total_steps", 0, 100000).count() == 2
    with pytest.raises(ValueError):
        quality.Check("m", "c", "accepted_range")
    flags = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    assert quality.accepted_values_violations(flags, "f", [True, False]).count() == 0
    keys = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in quality.unique_violations(keys, "k").collect()] == [("a", 2)]


def test_run_history_open_and_failed_runs(spark):
    ts = dt.datetime(2026, 1, 1, 0, 0, 0)
    events = spark.createDataFrame([
        ("r1", "run", "running", ts, 0, None, None),
        ("r2", "run", "running", ts, 0, None, None),
        ("r2", "ingest", "failure", ts + dt.timedelta(seconds=5), 2, 5000, "boom"),
        ("r2", "run", "failure", ts + dt.timedelta(seconds=6), 3, None, "boom"),
        ("r2", "run", "failure", ts + dt.timedelta(seconds=6), 3, None, "boom"),
    ], "run_id string, step string, status string, ts timestamp, seq bigint, "
       "duration_ms bigint, error_summary string")
    got = {r.run_id: r for r in runs.run_history(events).collect()}
    assert got["r1"].status == "running" and got["r1"].finished_at is None
    assert got["r2"].status == "failure" and got["r2"].error_summary == "boom"
    summary = runs.step_duration_summary(events).collect()
    assert [(r.step, r.runs, r.failures, r.median_duration_ms) for r in summary] == \
        [("ingest", 1, 1, 5000.0)]


def _drop(spark, files):
    stamp = dt.datetime(2026, 7, 1)
    return spark.createDataFrame(
        [(f"/drop/{name}", name, stamp, len(body), body) for name, body in files],
        "path string, file_name string, modified_at timestamp, length bigint, content binary")


def test_checksum_routing_and_lake_key(spark):
    drop = _drop(spark, [("pair.csv", b"a,b\n1,2\n"),
                         ("daily activity.csv", b"Id,ActivityDate\n1,1/21/2026\n2,junk\n3,1/20/2026\n"),
                         ("Heart--Rate (v2).csv", b"Id,Value\n1,2\n"),
                         ("Activity_Daily.csv", b"Id,ActivityDate\n"),
                         ("other.CSV", b"x\n")])
    catalog = {r.file_name: r for r in ingest.file_catalog(drop).collect()}
    assert "other.CSV" not in catalog
    assert catalog["pair.csv"].checksum == \
        "492d5ea496056f1a6a6592241032fab764c321596317930b4fa0e1e8bc3b7470"
    routes = {r.file_name: r for r in ingest.file_routing(ingest.file_catalog(drop)).collect()}
    assert routes["Heart--Rate (v2).csv"].direct_table == "heart_rate_v2"
    assert routes["Heart--Rate (v2).csv"].lake_dataset is None
    assert routes["Activity_Daily.csv"].lake_dataset == "daily_activity"
    keys = {r.file_name: r for r in ingest.lake_keys(drop).collect()}
    assert keys["daily activity.csv"].lake_key == "raw/activity/date=2026-01-20/daily_activity.csv"
    assert keys["Activity_Daily.csv"].error == "no_parseable_date"


def test_batch_fingerprint_example(spark):
    objects = spark.createDataFrame(
        [("raw/sleep/date=2026-01-01/sleep_a.csv", b"Id,SleepDay\n1,a\n2,b\n3,c\n"),
         ("raw/sleep/date=2026-01-02/sleep_b.csv", b"Id,SleepDay\n4,d\n\n5,e\n")],
        "key string, content binary")
    row = ingest.batch_fingerprint(objects).collect()[0]
    assert (row.source_filename, row.row_count) == ("s3_bulk::sleep", 5)
    assert row.checksum == "20fe441df2654c77aac20a7942d65d4248dbc9db43efe476de69f6e89ccddf34"
