"""Loads, reloads, landing runs and streams agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck
from trackwell.plans import checks_sql, marts_sql, operations, operations_sql, streams

CASES = [
    (operations.direct_ingest, operations_sql.DIRECT_INGEST_SQL),
    (operations.load_replace_last_file, operations_sql.LOAD_REPLACE_LAST_FILE_SQL),
    (operations.direct_append_load, operations_sql.DIRECT_APPEND_LOAD_SQL),
    (operations.direct_ingest_rerun, operations_sql.DIRECT_INGEST_RERUN_SQL),
    (operations.lake_reload, operations_sql.LAKE_RELOAD_SQL),
    (operations.lake_reload_sleep, operations_sql.LAKE_RELOAD_SLEEP_SQL),
    (operations.lake_landing, operations_sql.LAKE_LANDING_SQL),
    (operations.landing_rerun, operations_sql.LANDING_RERUN_SQL),
    (operations.scheduled_lake_run, operations_sql.SCHEDULED_LAKE_RUN_SQL),
    (streams.streaming_activity_staging, marts_sql.STG_DAILY_ACTIVITY_SQL),
    (streams.streaming_daily_summary, marts_sql.DAILY_USER_SUMMARY_SQL),
    (streams.streaming_run_status, checks_sql.RUN_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("job,sql", [(operations.lake_landing, operations_sql.LAKE_LANDING_SQL),
                                     (operations.landing_rerun, operations_sql.LANDING_RERUN_SQL)],
                         ids=["lake_landing", "landing_rerun"])
def test_landing_at_larger_scale(spark, job, sql, sf001):
    tables_dir = sf001.replace("sf0.01", "sf0.1")
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_volume_counts_stream_matches_batch_counts(spark, sf001):
    assert_same(streams.streaming_volume_counts(spark, sf001), duck(sf001),
                marts_sql.ACTIVITY_ROW_COUNTS_SQL)
