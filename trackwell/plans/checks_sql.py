"""Reference SQL (DuckDB dialect) for the data checks, the model build and the audits.

Built on the staging and mart statements of ``marts_sql``; each constant states
what one job returns over views named after the input tables.
"""

from __future__ import annotations

from trackwell.plans import marts_sql as M

_HEALTH = f"""health AS (
  SELECT *, CAST({M._EFFICIENCY} AS DECIMAL(38,4)) AS sleep_efficiency_ratio FROM summary)"""
_VOL = f"vol AS (WITH {M._volume('stg', 'activity_date')})"
_ALL = f"WITH {M._BASE}, {M._SUMMARY}, {_HEALTH}, {M._BASELINE}, {M._DEVIATION}, {_VOL}"

# Published model name -> the CTE that holds its rows.
_MODELS = {
    "stg_daily_activity": "stg", "stg_sleep": "slp", "user_daily_activity": "uda",
    "daily_user_summary": "summary", "mart_daily_health_metrics": "health",
    "user_baseline_activity": "baseline", "user_activity_deviation": "dev",
    "mart_data_volume_anomaly": "vol",
}

_SCOPE = "total_steps IS NOT NULL AND baseline_steps > 0"

# (model, column, scope) of the 24 declared not-null rules, in declared order.
_NOT_NULL = [
    ("stg_daily_activity", "user_id", None), ("stg_daily_activity", "activity_date", None),
    ("stg_sleep", "user_id", None), ("stg_sleep", "sleep_date", None),
    ("user_daily_activity", "user_id", None), ("user_daily_activity", "activity_date", None),
    ("user_daily_activity", "user_day_id", None),
    ("daily_user_summary", "user_id", None), ("daily_user_summary", "activity_date", None),
    ("daily_user_summary", "user_day_id", None),
    ("mart_daily_health_metrics", "user_id", None),
    ("mart_daily_health_metrics", "activity_date", None),
    ("mart_daily_health_metrics", "user_day_id", None),
    ("user_baseline_activity", "user_id", None),
    ("user_baseline_activity", "baseline_start_date", None),
    ("user_baseline_activity", "baseline_end_date", None),
    ("user_baseline_activity", "baseline_steps", None),
    ("user_activity_deviation", "user_id", None),
    ("user_activity_deviation", "activity_date", None),
    ("user_activity_deviation", "user_day_id", None),
    ("user_activity_deviation", "baseline_steps", None),
    ("user_activity_deviation", "steps_pct_of_baseline", _SCOPE),
    ("mart_data_volume_anomaly", "metric_date", None),
    ("mart_data_volume_anomaly", "row_count", None),
]
_UNIQUE = [("user_daily_activity", "user_day_id"), ("daily_user_summary", "user_day_id"),
           ("mart_daily_health_metrics", "user_day_id"), ("user_activity_deviation", "user_day_id"),
           ("mart_data_volume_anomaly", "metric_date")]
_RANGES = [("user_daily_activity", "total_steps", "total_steps < 0 OR total_steps > 100000"),
           ("user_activity_deviation", "total_steps", "total_steps < 0 OR total_steps > 100000"),
           ("mart_daily_health_metrics", "sleep_efficiency_ratio",
            "sleep_efficiency_ratio < 0 OR sleep_efficiency_ratio > 1"),
           ("user_baseline_activity", "baseline_steps", "baseline_steps < 1"),
           ("user_activity_deviation", "baseline_steps", "baseline_steps < 1")]


def _null_count(model: str, column: str, scope: str | None) -> str:
    where = f"{column} IS NULL" + (f" AND {scope}" if scope else "")
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {where}) AS BIGINT) AS failures FROM {_MODELS[model]}")


def _unique_values(model: str, column: str) -> str:
    text = (f"strftime({column}, '%Y-%m-%d')" if column == "metric_date"
            else f"CAST({column} AS VARCHAR)")
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, {text} AS value, "
            f"CAST(count(*) AS BIGINT) AS occurrences FROM {_MODELS[model]} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1")


CHECK_NOT_NULL_SQL = (f"{_ALL} SELECT model, column_name, failures AS null_rows FROM ("
                      + " UNION ALL ".join(_null_count(*r) for r in _NOT_NULL) + ")")

CHECK_UNIQUE_KEYS_SQL = f"{_ALL} " + " UNION ALL ".join(_unique_values(*r) for r in _UNIQUE)

CHECK_STEPS_RANGE_SQL = (f"{_ALL} SELECT user_id, activity_date, user_day_id, total_steps "
                         f"FROM uda WHERE total_steps < 0 OR total_steps > 100000")

CHECK_SLEEP_EFFICIENCY_RANGE_SQL = (
    f"{_ALL} SELECT user_id, activity_date, sleep_efficiency_ratio FROM health "
    f"WHERE sleep_efficiency_ratio < 0 OR sleep_efficiency_ratio > 1")

CHECK_BASELINE_STEPS_RANGE_SQL = (
    f"{_ALL} SELECT 'user_baseline_activity' AS model, user_id, baseline_steps FROM baseline "
    f"WHERE baseline_steps < 1 UNION ALL "
    f"SELECT 'user_activity_deviation' AS model, user_id, baseline_steps FROM dev "
    f"WHERE baseline_steps < 1")

CHECK_ANOMALY_FLAG_VALUES_SQL = (
    f"{_ALL} SELECT CAST(row_count_anomaly_flag AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM vol "
    f"WHERE row_count_anomaly_flag IS NOT NULL AND row_count_anomaly_flag NOT IN (true, false) "
    f"GROUP BY row_count_anomaly_flag")

CHECK_SCOPED_DEVIATION_PCT_SQL = (
    f"{_ALL} SELECT user_day_id, user_id, total_steps, baseline_steps FROM dev "
    f"WHERE {_SCOPE} AND steps_pct_of_baseline IS NULL")


def _suite_parts() -> list[str]:
    parts = [f"SELECT model, column_name, 'not_null' AS \"check\", failures FROM "
             f"({_null_count(*r)})" for r in _NOT_NULL]
    parts += [f"SELECT '{m}' AS model, '{c}' AS column_name, 'unique' AS \"check\", "
              f"CAST(count(*) AS BIGINT) AS failures FROM ({_unique_values(m, c)})"
              for m, c in _UNIQUE]
    parts += [f"SELECT '{m}' AS model, '{c}' AS column_name, 'accepted_range' AS \"check\", "
              f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failures FROM {_MODELS[m]}"
              for m, c, cond in _RANGES]
    parts += ["SELECT 'mart_data_volume_anomaly' AS model, 'row_count_anomaly_flag' AS column_name, "
              "'accepted_values' AS \"check\", CAST(count(DISTINCT row_count_anomaly_flag) "
              "FILTER (WHERE row_count_anomaly_flag NOT IN (true, false)) AS BIGINT) AS failures "
              "FROM vol"]
    return parts


QUALITY_SUITE_SQL = (f"{_ALL} SELECT model, column_name, \"check\", failures, failures = 0 AS passed "
                     f"FROM (" + " UNION ALL ".join(_suite_parts()) + ")")

MODEL_BUILD_SQL = f"{_ALL} " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {cte}"
    for name, cte in _MODELS.items())

RUN_HISTORY_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
term AS (SELECT run_id, ts, status, error_summary,
                row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn
         FROM ev WHERE step = 'run' AND status IN ('success', 'failure'))
SELECT s.run_id, s.started_at, t.ts AS finished_at, coalesce(t.status, 'running') AS status,
       t.error_summary
FROM (SELECT run_id, min(ts) AS started_at FROM ev GROUP BY run_id) s
LEFT JOIN (SELECT * FROM term WHERE rn = 1) t ON s.run_id = t.run_id"""

STEP_DURATION_SUMMARY_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events
            WHERE step IN ('ingest', 'build_models') AND status IN ('success', 'failure'))
SELECT step, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       CAST(count(DISTINCT run_id) FILTER (WHERE status = 'failure') AS BIGINT) AS failures,
       CAST(quantile_cont(duration_ms, 0.5) AS DOUBLE) AS median_duration_ms,
       max(duration_ms) AS max_duration_ms
FROM ev GROUP BY step"""

REPEATED_RAW_ROWS_SQL = """
WITH a AS (SELECT 'daily_activity' AS table_name, source_file, count(*) AS n
           FROM activity_export
           GROUP BY Id, ActivityDate, TotalSteps, TotalDistance, VeryActiveMinutes,
                    FairlyActiveMinutes, LightlyActiveMinutes, SedentaryMinutes, Calories,
                    source_file
           HAVING count(*) > 1),
s AS (SELECT 'sleep' AS table_name, source_file, count(*) AS n
      FROM sleep_export
      GROUP BY Id, SleepDay, TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed, source_file
      HAVING count(*) > 1)
SELECT table_name, source_file, CAST(count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT * FROM a UNION ALL SELECT * FROM s)
GROUP BY table_name, source_file"""

MANIFEST_ROW_RECONCILIATION_SQL = """
WITH per_file AS (
  SELECT 'daily_activity' AS table_name, source_file, CAST(count(*) AS BIGINT) AS table_rows
  FROM activity_export GROUP BY source_file
  UNION ALL
  SELECT 'sleep', source_file, CAST(count(*) AS BIGINT) FROM sleep_export GROUP BY source_file)
SELECT p.table_name, p.source_file, p.table_rows, m.row_count AS manifest_rows
FROM per_file p LEFT JOIN ingest_manifest m ON m.source_filename = p.source_file
WHERE m.row_count IS NULL OR m.row_count <> p.table_rows"""
