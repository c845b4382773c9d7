"""Exports as trackers and people write them: long headers, notes with line breaks, odd column names."""

from __future__ import annotations

import datetime as dt

import pytest

from trackwell.functions.values import rounded_decimal, rounded_integer
from trackwell.operators import ingest
from trackwell.operators.baseline import user_activity_deviation
from trackwell.sources.storage import arrow_uri, qualified_path

FILES = "path string, file_name string, modified_at timestamp, length long, content binary"


def drop_folder(spark, **bodies: str):
    """Made-up files, by name without the ending."""
    rows = [(f"/drop/{name}.csv", f"{name}.csv", dt.datetime(2026, 7, 1), len(body), bytearray(body.encode()))
            for name, body in bodies.items()]
    return spark.createDataFrame(rows, FILES)


def test_header_of_any_length(spark):
    extra = ",".join(f"{'Column' * 40}{i}" for i in range(350))
    files = drop_folder(spark, my_daily_activity=f"{extra},Id,ActivityDate\n{',' * 350}7,7/1/2026\n")
    assert [(r.error, r.partition_date) for r in ingest.lake_keys(files).collect()] == [(None, dt.date(2026, 7, 1))]


def test_storage_paths(spark):
    assert qualified_path(spark, "/data/lake") == "file:/data/lake"
    assert arrow_uri("file:/data/lake") == arrow_uri("file:///data/lake") == "file:///data/lake"
    assert arrow_uri("s3a://bucket/lake") == "s3://bucket/lake"
    assert arrow_uri("hdfs://name:8020/lake") == "hdfs://name:8020/lake"


def test_numbers_with_many_digits_round_once(spark):
    rows = spark.createDataFrame([("12.5000000000000000001", "2.6749999999999999999999"), ("12.50000000000000000000", "2.675")],
                                 "whole string, part string")
    found = rows.select(rounded_integer("whole").parsed, rounded_decimal("part").parsed).collect()
    assert [(a, str(b)) for a, b in found] == [(13, "2.67"), (12, "2.68")]


def test_rows_without_a_user_are_kept_without_a_baseline(spark):
    day = dt.date(2026, 7, 1)
    columns = ("user_id string, activity_date date, total_steps int, total_distance decimal(10,2), calories int, "
               "very_active_minutes int, fairly_active_minutes int, lightly_active_minutes int, sedentary_minutes int, "
               "user_day_id string")
    rows = spark.createDataFrame([(user, day, 100, None, 1, 1, 1, 1, 1, None) for user in ("1", None)], columns)
    baselines = spark.createDataFrame([("1", day, day, 14, 50.0)], "user_id string, baseline_start_date date, "
                                      "baseline_end_date date, baseline_active_days long, baseline_steps double")
    found = {r.user_id: r.steps_pct_of_baseline for r in user_activity_deviation(rows, baselines).collect()}
    assert found == {"1": 2.0, None: None}
