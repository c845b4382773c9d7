"""Data checks, the model build and the raw audits agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck
from trackwell.plans import checks, checks_sql

CASES = [
    ("check_not_null", checks_sql.CHECK_NOT_NULL_SQL),
    ("check_unique_keys", checks_sql.CHECK_UNIQUE_KEYS_SQL),
    ("check_steps_range", checks_sql.CHECK_STEPS_RANGE_SQL),
    ("check_sleep_efficiency_range", checks_sql.CHECK_SLEEP_EFFICIENCY_RANGE_SQL),
    ("check_baseline_steps_range", checks_sql.CHECK_BASELINE_STEPS_RANGE_SQL),
    ("check_anomaly_flag_values", checks_sql.CHECK_ANOMALY_FLAG_VALUES_SQL),
    ("check_scoped_deviation_pct", checks_sql.CHECK_SCOPED_DEVIATION_PCT_SQL),
    ("quality_suite", checks_sql.QUALITY_SUITE_SQL),
    ("model_build", checks_sql.MODEL_BUILD_SQL),
    ("run_history", checks_sql.RUN_HISTORY_SQL),
    ("step_duration_summary", checks_sql.STEP_DURATION_SUMMARY_SQL),
    ("repeated_raw_rows", checks_sql.REPEATED_RAW_ROWS_SQL),
    ("manifest_row_reconciliation", checks_sql.MANIFEST_ROW_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    df = getattr(checks, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql)
