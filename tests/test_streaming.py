"""Streaming jobs end with the batch results, and a restart neither loses nor repeats rows."""

from __future__ import annotations

from trackwell.operators import runs, staging
from trackwell.plans import marts
from trackwell.sources.tables import table_path
from trackwell.streaming import jobs as S


def _multiset(df):
    return sorted(map(repr, df.collect()))


def test_staging_stream_restart_is_exactly_once(spark, sf0001, tmp_path):
    path = table_path(sf0001, "activity_export")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    S.await_all(S.start_activity_staging(S.read_stream(spark, path), out, checkpoint))
    S.await_all(S.start_activity_staging(S.read_stream(spark, path), out, checkpoint))
    raw = spark.read.parquet(path)
    assert _multiset(spark.read.parquet(f"{out}/staged")) == _multiset(staging.stage_activity(raw))
    assert _multiset(spark.read.parquet(f"{out}/bad_rows")) == _multiset(staging.activity_bad_rows(raw))


def test_daily_summary_stream_matches_batch(spark, sf0001, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    activity = S.read_stream(spark, table_path(sf0001, "activity_export"))
    sleep = S.read_stream(spark, table_path(sf0001, "sleep_export"))
    S.await_all(S.start_daily_summary(activity, sleep, out, checkpoint))
    activity = S.read_stream(spark, table_path(sf0001, "activity_export"))
    sleep = S.read_stream(spark, table_path(sf0001, "sleep_export"))
    S.await_all(S.start_daily_summary(activity, sleep, out, checkpoint))
    assert _multiset(S.daily_summary_table(spark, out)) == \
        _multiset(marts.daily_user_summary(spark, sf0001))


def test_run_status_stream_matches_history(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    events = S.read_stream(spark, table_path(sf0001, "run_events"))
    S.await_all([S.start_run_status(events, out, str(tmp_path / "ck"))])
    batch = runs.run_history(spark.read.parquet(table_path(sf0001, "run_events")))
    assert _multiset(S.run_status_table(spark, out)) == _multiset(batch)
