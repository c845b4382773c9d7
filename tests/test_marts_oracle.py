"""Every mart and staged table agrees with its reference SQL on the test tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck
from trackwell.plans import marts, marts_sql

CASES = [
    ("stg_daily_activity", marts_sql.STG_DAILY_ACTIVITY_SQL),
    ("stg_sleep", marts_sql.STG_SLEEP_SQL),
    ("activity_bad_rows", marts_sql.ACTIVITY_BAD_ROWS_SQL),
    ("sleep_bad_rows", marts_sql.SLEEP_BAD_ROWS_SQL),
    ("raw_column_profile", marts_sql.RAW_COLUMN_PROFILE_SQL),
    ("user_daily_activity", marts_sql.USER_DAILY_ACTIVITY_SQL),
    ("daily_user_summary", marts_sql.DAILY_USER_SUMMARY_SQL),
    ("daily_health_metrics", marts_sql.DAILY_HEALTH_METRICS_SQL),
    ("user_baseline_activity", marts_sql.USER_BASELINE_ACTIVITY_SQL),
    ("user_activity_deviation", marts_sql.USER_ACTIVITY_DEVIATION_SQL),
    ("activity_volume_anomaly", marts_sql.ACTIVITY_VOLUME_ANOMALY_SQL),
    ("sleep_volume_anomaly", marts_sql.SLEEP_VOLUME_ANOMALY_SQL),
    ("sleep_only_days", marts_sql.SLEEP_ONLY_DAYS_SQL),
    ("date_bounds", marts_sql.DATE_BOUNDS_SQL),
    ("cohort_rows", marts_sql.COHORT_ROWS_SQL),
    ("cohort_trend", marts_sql.COHORT_TREND_SQL),
    ("latest_kpis", marts_sql.LATEST_KPIS_SQL),
    ("activity_by_sleep_hours", marts_sql.ACTIVITY_BY_SLEEP_HOURS_SQL),
    ("below_baseline_spells", marts_sql.BELOW_BASELINE_SPELLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    df = getattr(marts, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)
