"""Reference SQL (DuckDB dialect) for the staged tables and marts.

Each constant states, independently of the DataFrame code, what one job
returns, over views named after the input tables. The tests run both and
compare the results. The SQL is assembled from small fragments so that every
statement applies the same reading rules.
"""

from __future__ import annotations

from trackwell.functions.values import LONG_FRACTION

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>')"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _t(c: str) -> str:
    return f"trim({c}, {_WS})"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_t(c)} IN {_TOKENS})"


def _present(c: str) -> str:
    return f"(CASE WHEN {_t(c)} IN {_TOKENS} THEN NULL ELSE {_t(c)} END)"


def _whole(c: str) -> str:
    p = _present(c)
    return f"(CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') THEN TRY_CAST({p} AS BIGINT) END)"


def _int(c: str) -> str:
    p = _present(c)
    exact = f"(CASE WHEN regexp_full_match({p}, {_DECIMAL}) THEN TRY_CAST(regexp_replace({p}, '{LONG_FRACTION}', '\\11') AS DECIMAL(38,18)) END)"
    return f"TRY_CAST(round_even({exact}, 0) AS INTEGER)"


def _dec2(c: str) -> str:
    p = _present(c)
    exact = f"(CASE WHEN regexp_full_match({p}, {_DECIMAL}) THEN TRY_CAST(regexp_replace({p}, '{LONG_FRACTION}', '\\11') AS DECIMAL(38,18)) END)"
    return f"TRY_CAST(round({exact}, 2) AS DECIMAL(10,2))"


def _mdy(c: str) -> str:
    p = _present(c)
    return (f"(CASE WHEN regexp_full_match({p}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"AND NOT starts_with(split_part({p}, '/', 3), '0000') "
            f"THEN CAST(try_strptime({p}, '%m/%d/%Y') AS DATE) END)")


def _mdy_clock(c: str) -> str:
    p = _present(c)
    return (f"(CASE WHEN regexp_full_match({p}, "
            f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]') "
            f"AND NOT starts_with(split_part({p}, '/', 3), '0000') "
            f"THEN CAST(try_strptime(upper({p}), '%m/%d/%Y %I:%M:%S %p') AS DATE) END)")


_ACTIVITY_RULES = [
    ("Id", "user_id", _whole), ("ActivityDate", "activity_date", _mdy),
    ("TotalSteps", "total_steps", _int), ("TotalDistance", "total_distance", _dec2),
    ("VeryActiveMinutes", "very_active_minutes", _int),
    ("FairlyActiveMinutes", "fairly_active_minutes", _int),
    ("LightlyActiveMinutes", "lightly_active_minutes", _int),
    ("SedentaryMinutes", "sedentary_minutes", _int), ("Calories", "calories", _int),
]
_SLEEP_RULES = [
    ("Id", "user_id", _whole), ("SleepDay", "sleep_date", _mdy_clock),
    ("TotalSleepRecords", "total_sleep_records", _int),
    ("TotalMinutesAsleep", "total_minutes_asleep", _int),
    ("TotalTimeInBed", "total_time_in_bed", _int),
]


def _bad(rules) -> list[str]:
    return [f"(NOT {_missing(raw)} AND {rule(raw)} IS NULL)" for raw, _, rule in rules]


def _staged_select(rules, table: str) -> str:
    cols = ", ".join(f"{rule(raw)} AS {name}" for raw, name, rule in rules)
    ok = " AND ".join(f"NOT {b}" for b in _bad(rules))
    return f"SELECT {cols} FROM {table} WHERE {ok}"


def _bad_select(rules, table: str) -> str:
    raw_cols = ", ".join(raw for raw, _, _ in rules)
    names = ", ".join(
        f"CASE WHEN {b} THEN '{raw}' END" for b, (raw, _, _) in zip(_bad(rules), rules))
    any_bad = " OR ".join(_bad(rules))
    return (f"SELECT {raw_cols}, source_file, list_filter([{names}], lambda x: x IS NOT NULL) "
            f"AS bad_columns FROM {table} WHERE {any_bad}")


STG_DAILY_ACTIVITY_SQL = _staged_select(_ACTIVITY_RULES, "activity_export")
STG_SLEEP_SQL = _staged_select(_SLEEP_RULES, "sleep_export")
ACTIVITY_BAD_ROWS_SQL = _bad_select(_ACTIVITY_RULES, "activity_export")
SLEEP_BAD_ROWS_SQL = _bad_select(_SLEEP_RULES, "sleep_export")


def _profile(rules, table: str, table_name: str) -> str:
    parts = []
    for raw, _, rule in rules:
        parts.append(
            f"SELECT '{table_name}' AS table_name, '{raw}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {_missing(raw)}) AS BIGINT) AS null_values, "
            f"CAST(count(*) FILTER (WHERE NOT {_missing(raw)} AND {rule(raw)} IS NULL) AS BIGINT) "
            f"AS malformed_values, "
            f"CAST(count(*) FILTER (WHERE NOT {_missing(raw)} AND {rule(raw)} IS NOT NULL) AS BIGINT) "
            f"AS parsed_values FROM {table}")
    return " UNION ALL ".join(parts)


RAW_COLUMN_PROFILE_SQL = (_profile(_ACTIVITY_RULES, "activity_export", "daily_activity")
                          + " UNION ALL " + _profile(_SLEEP_RULES, "sleep_export", "sleep"))

_KEY = "CAST(user_id AS VARCHAR) || '-' || strftime(activity_date, '%Y-%m-%d')"

_BASE = f"""stg AS ({STG_DAILY_ACTIVITY_SQL}),
slp AS ({STG_SLEEP_SQL}),
uda AS (SELECT *, {_KEY} AS user_day_id FROM stg)"""

USER_DAILY_ACTIVITY_SQL = f"WITH {_BASE} SELECT * FROM uda"

_SUMMARY = """summary AS (
  SELECT a.user_id, a.activity_date, a.total_steps, a.total_distance, a.very_active_minutes,
         a.fairly_active_minutes, a.lightly_active_minutes, a.sedentary_minutes, a.calories,
         s.total_sleep_records, s.total_minutes_asleep, s.total_time_in_bed,
         CAST(a.user_id AS VARCHAR) || '-' || strftime(a.activity_date, '%Y-%m-%d') AS user_day_id
  FROM (SELECT user_id, activity_date,
               CAST(sum(total_steps) AS BIGINT) AS total_steps,
               CAST(sum(total_distance) AS DECIMAL(20,2)) AS total_distance,
               CAST(sum(very_active_minutes) AS BIGINT) AS very_active_minutes,
               CAST(sum(fairly_active_minutes) AS BIGINT) AS fairly_active_minutes,
               CAST(sum(lightly_active_minutes) AS BIGINT) AS lightly_active_minutes,
               CAST(sum(sedentary_minutes) AS BIGINT) AS sedentary_minutes,
               CAST(sum(calories) AS BIGINT) AS calories
        FROM stg GROUP BY user_id, activity_date) a
  LEFT JOIN (SELECT user_id, sleep_date,
                    CAST(sum(total_sleep_records) AS BIGINT) AS total_sleep_records,
                    CAST(sum(total_minutes_asleep) AS BIGINT) AS total_minutes_asleep,
                    CAST(sum(total_time_in_bed) AS BIGINT) AS total_time_in_bed
             FROM slp GROUP BY user_id, sleep_date) s
    ON a.user_id = s.user_id AND a.activity_date = s.sleep_date)"""

DAILY_USER_SUMMARY_SQL = f"WITH {_BASE}, {_SUMMARY} SELECT * FROM summary"

# Efficiency in ten-thousandths, rounded half away from zero with integer arithmetic.
_EFFICIENCY = """CASE WHEN total_time_in_bed > 0 AND total_minutes_asleep IS NOT NULL THEN
  CAST(sign(total_minutes_asleep) * ((20000 * abs(total_minutes_asleep) + total_time_in_bed)
       // (2 * total_time_in_bed)) AS DECIMAL(38,0)) / 10000 END"""

DAILY_HEALTH_METRICS_SQL = f"""WITH {_BASE}, {_SUMMARY}
SELECT user_id, activity_date, total_steps, total_distance, very_active_minutes,
       fairly_active_minutes, lightly_active_minutes, sedentary_minutes, calories,
       total_sleep_records, total_minutes_asleep, total_time_in_bed,
       CAST({_EFFICIENCY} AS DECIMAL(38,4)) AS sleep_efficiency_ratio, user_day_id
FROM summary"""

_BASELINE = """baseline AS (
  SELECT user_id, min(activity_date) AS baseline_start_date, max(activity_date) AS baseline_end_date,
         CAST(count(*) AS BIGINT) AS baseline_active_days,
         CAST(quantile_cont(total_steps, 0.5) AS DOUBLE) AS baseline_steps
  FROM (SELECT user_id, activity_date, total_steps,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY activity_date ASC NULLS LAST, total_steps ASC) AS rn
        FROM uda WHERE total_steps > 0) ranked
  WHERE rn <= 14 GROUP BY user_id)"""

USER_BASELINE_ACTIVITY_SQL = f"WITH {_BASE}, {_BASELINE} SELECT * FROM baseline"

_DEVIATION = """dev AS (
  SELECT u.user_id, u.activity_date, u.total_steps, u.total_distance, u.very_active_minutes,
         u.fairly_active_minutes, u.lightly_active_minutes, u.sedentary_minutes, u.calories,
         u.user_day_id, b.baseline_steps, b.baseline_start_date, b.baseline_end_date,
         b.baseline_active_days,
         CASE WHEN b.baseline_steps <> 0 THEN u.total_steps / b.baseline_steps END
           AS steps_pct_of_baseline,
         u.total_steps - b.baseline_steps AS steps_delta_from_baseline,
         coalesce(u.activity_date BETWEEN b.baseline_start_date AND b.baseline_end_date, false)
           AS is_baseline_window
  FROM uda u LEFT JOIN baseline b ON u.user_id = b.user_id)"""

USER_ACTIVITY_DEVIATION_SQL = f"WITH {_BASE}, {_BASELINE}, {_DEVIATION} SELECT * FROM dev"


def _volume(source: str, date_col: str) -> str:
    return f"""counts AS (SELECT {date_col} AS metric_date, CAST(count(*) AS BIGINT) AS row_count
                FROM {source} GROUP BY {date_col}),
framed AS (SELECT metric_date, row_count,
           sum(row_count) OVER w AS s, count(row_count) OVER w AS n
           FROM counts
           WINDOW w AS (ORDER BY metric_date ASC NULLS LAST
                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT metric_date, row_count,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END AS trailing_avg_row_count,
       coalesce(n > 0 AND s <> 0 AND 10 * abs(row_count * n - s) > 3 * s, false)
         AS row_count_anomaly_flag
FROM framed"""


ACTIVITY_VOLUME_ANOMALY_SQL = f"WITH {_BASE}, {_volume('stg', 'activity_date')}"
SLEEP_VOLUME_ANOMALY_SQL = f"WITH {_BASE}, {_volume('slp', 'sleep_date')}"

ACTIVITY_ROW_COUNTS_SQL = (f"WITH {_BASE} SELECT activity_date AS metric_date, "
                           f"CAST(count(*) AS BIGINT) AS row_count FROM stg GROUP BY activity_date")

SLEEP_ONLY_DAYS_SQL = f"""WITH {_BASE}
SELECT s.user_id, s.sleep_date, CAST(count(*) AS BIGINT) AS sleep_rows,
       CAST(sum(s.total_minutes_asleep) AS BIGINT) AS total_minutes_asleep
FROM slp s
WHERE s.user_id IS NOT NULL AND s.sleep_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg a WHERE a.user_id = s.user_id AND a.activity_date = s.sleep_date)
GROUP BY s.user_id, s.sleep_date"""

DATE_BOUNDS_SQL = f"""WITH {_BASE}, {_BASELINE}, {_DEVIATION}
SELECT min(activity_date) AS min_date, max(activity_date) AS max_date FROM dev"""

_COHORT = """cohort AS (
  SELECT activity_date, user_id, total_steps, baseline_steps, baseline_active_days,
         steps_pct_of_baseline
  FROM dev
  WHERE activity_date BETWEEN (SELECT min(activity_date) FROM dev)
                          AND (SELECT max(activity_date) FROM dev)
    AND baseline_active_days >= 10 AND baseline_steps > 0
    AND steps_pct_of_baseline IS NOT NULL)"""

COHORT_ROWS_SQL = f"WITH {_BASE}, {_BASELINE}, {_DEVIATION}, {_COHORT} SELECT * FROM cohort"

_TREND = """trend AS (
  SELECT activity_date,
         quantile_cont(steps_pct_of_baseline, 0.5) AS median_pct,
         quantile_cont(steps_pct_of_baseline, 0.25) AS p25,
         quantile_cont(steps_pct_of_baseline, 0.75) AS p75,
         CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
         avg(CASE WHEN steps_pct_of_baseline < 0.8 THEN 1 ELSE 0 END) AS pct_users_below_0_8
  FROM cohort GROUP BY activity_date)"""

COHORT_TREND_SQL = (f"WITH {_BASE}, {_BASELINE}, {_DEVIATION}, {_COHORT}, {_TREND} "
                    f"SELECT * FROM trend ORDER BY activity_date")

LATEST_KPIS_SQL = (f"WITH {_BASE}, {_BASELINE}, {_DEVIATION}, {_COHORT}, {_TREND} "
                   f"SELECT activity_date, active_users, pct_users_below_0_8 * 100 AS pct_below_percent "
                   f"FROM trend ORDER BY activity_date DESC LIMIT 1")

_DAY_RATIOS = """days AS (
  SELECT user_id, activity_date, max(steps_pct_of_baseline) AS ratio FROM cohort GROUP BY user_id, activity_date)"""

ACTIVITY_BY_SLEEP_HOURS_SQL = f"""WITH {_BASE}, {_SUMMARY}, {_BASELINE}, {_DEVIATION}, {_COHORT}, {_DAY_RATIOS}
SELECT CAST(total_minutes_asleep // 60 AS BIGINT) AS hours_asleep, count(*) AS user_days,
       count(DISTINCT user_id) AS users, quantile_cont(ratio, 0.25) AS p25, quantile_cont(ratio, 0.5) AS median_pct,
       quantile_cont(ratio, 0.75) AS p75, avg(CASE WHEN ratio < 0.8 THEN 1 ELSE 0 END) AS share_below
FROM days JOIN summary USING (user_id, activity_date) WHERE total_minutes_asleep >= 0
GROUP BY total_minutes_asleep // 60"""

# Days below that follow each other keep the same difference between their places
# among all days of the user and among the low ones.
BELOW_BASELINE_SPELLS_SQL = f"""WITH {_BASE}, {_BASELINE}, {_DEVIATION}, {_COHORT}, {_DAY_RATIOS},
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY activity_date)
                     - row_number() OVER (PARTITION BY user_id, ratio < 0.8 ORDER BY activity_date) AS run,
                  max(activity_date) OVER (PARTITION BY user_id) AS last_date FROM days)
SELECT user_id, min(activity_date) AS start_date, max(activity_date) AS end_date, count(*) AS days,
       avg(ratio) AS mean_ratio, max(activity_date) = max(last_date) AS ongoing
FROM placed WHERE ratio < 0.8 GROUP BY user_id, run"""
