"""Reference SQL (DuckDB dialect) for loads, the lake reload and landing plans.

Each constant states what one job returns over views named after the input
tables, using the catalog, routing and lake-key statements of ``ingest_sql``.
Fields are split on commas, which reads the exports exactly as long as no
field is quoted.
"""

from __future__ import annotations

from trackwell.plans import checks_sql
from trackwell.plans import ingest_sql as I

_ACTIVITY_COLUMNS = ["Id", "ActivityDate", "TotalSteps", "TotalDistance", "VeryActiveMinutes",
                     "FairlyActiveMinutes", "LightlyActiveMinutes", "SedentaryMinutes", "Calories"]
_SLEEP_COLUMNS = ["Id", "SleepDay", "TotalSleepRecords", "TotalMinutesAsleep", "TotalTimeInBed"]


def _records(source: str, name_col: str, with_source: bool,
             columns: list[str] = _ACTIVITY_COLUMNS) -> str:
    """Records of the bodies in ``source``, aligned by header name."""
    cols = ", ".join(
        f"NULLIF(string_split(line, ',')[list_position(header, '{c}')], '') AS {c}"
        for c in columns)
    source_col = f", {name_col} AS source_file" if with_source else ""
    return f"""SELECT {cols}{source_col}
FROM (SELECT {name_col}, string_split(lines[1], ',') AS header, unnest(lines[2:]) AS line
      FROM (SELECT {name_col}, {I._LINES} AS lines FROM {source}))"""


_ACTIVITY_FILES = """act_files AS (
  SELECT c.file_name, c.content, c.checksum FROM catalog c JOIN routing r USING (file_name)
  WHERE r.direct_table = 'daily_activity'),
act_pending AS (
  SELECT * FROM act_files a
  WHERE NOT EXISTS (SELECT 1 FROM ingest_manifest m
                    WHERE m.source_filename = a.file_name AND m.checksum = a.checksum))"""

_ACT_WITH = f"WITH {I._CATALOG}, {I._ROUTING}, {_ACTIVITY_FILES}"
_EXISTING = ("SELECT Id, ActivityDate, TotalSteps, TotalDistance, VeryActiveMinutes, "
             "FairlyActiveMinutes, LightlyActiveMinutes, SedentaryMinutes, Calories, source_file "
             "FROM activity_export")

DIRECT_INGEST_SQL = f"""{_ACT_WITH}
{_records("(SELECT * FROM act_files WHERE EXISTS (SELECT 1 FROM act_pending))", "file_name", True)}
UNION ALL
{_EXISTING} WHERE NOT EXISTS (SELECT 1 FROM act_pending)"""

LOAD_REPLACE_LAST_FILE_SQL = f"""{_ACT_WITH}
{_records("(SELECT * FROM act_pending WHERE file_name = (SELECT max(file_name) FROM act_pending))",
          "file_name", True)}
UNION ALL
{_EXISTING} WHERE NOT EXISTS (SELECT 1 FROM act_pending)"""

DIRECT_APPEND_LOAD_SQL = f"""{_ACT_WITH}
{_EXISTING}
UNION ALL
{_records("act_pending", "file_name", True)}"""

# A completed direct load leaves nothing pending: the rerun finds no file.
DIRECT_INGEST_RERUN_SQL = """
SELECT CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS VARCHAR) AS direct_table,
       CAST(NULL AS VARCHAR) AS checksum, CAST(NULL AS BIGINT) AS row_count
WHERE false"""

LAKE_RELOAD_SLEEP_SQL = _records(
    "(SELECT key, content FROM lake_objects "
    "WHERE starts_with(key, 'raw/sleep/') AND suffix(lower(key), '.csv'))", "key", False, _SLEEP_COLUMNS)

LAKE_RELOAD_SQL = _records(
    "(SELECT key, content FROM lake_objects "
    "WHERE starts_with(key, 'raw/activity/') AND suffix(lower(key), '.csv'))", "key", False)

_LANDED = f"{I._PLAN}, landed AS (SELECT file_name, lake_key, action, error FROM plan)"

LAKE_LANDING_SQL = f"WITH {I._CATALOG}, {I._ROUTING}, {I._KEYS}, {_LANDED} SELECT * FROM landed"

# After a completed landing every valid file's record is in the manifest, except
# where another valid file shares its key and overwrote it: those upload again.
LANDING_RERUN_SQL = f"""WITH {I._CATALOG}, {I._ROUTING}, {I._KEYS}
SELECT file_name, lake_key,
       CASE WHEN error IS NOT NULL THEN NULL
            WHEN count(*) FILTER (WHERE error IS NULL) OVER (PARTITION BY lake_key) > 1
              THEN 'upload'
            ELSE 'skip' END AS action,
       error
FROM keys"""

# The lake after landing: stored objects, with each uploaded key holding the body
# of its last uploaded file by name.
_LAKE_AFTER = """lake_after AS (
  SELECT key, content FROM lake_objects
  WHERE key NOT IN (SELECT lake_key FROM landed WHERE action = 'upload')
  UNION ALL
  SELECT l.lake_key AS key, c.content
  FROM (SELECT lake_key, max(file_name) AS file_name FROM landed
        WHERE action = 'upload' GROUP BY lake_key) l
  JOIN catalog c USING (file_name))"""

_RELOADED = f"""activity_export AS ({_records(
    "(SELECT key, content FROM lake_after "
    "WHERE starts_with(key, 'raw/activity/') AND suffix(lower(key), '.csv'))", "key", False)}),
sleep_export AS ({_records(
    "(SELECT key, content FROM lake_after "
    "WHERE starts_with(key, 'raw/sleep/') AND suffix(lower(key), '.csv'))", "key", False,
    _SLEEP_COLUMNS)})"""

# Landing, a full reload from the lake it left, the model build, then the 35
# checks: the reloaded tables shadow the raw tables of the same names.
SCHEDULED_LAKE_RUN_SQL = (
    f"WITH {I._CATALOG}, {I._ROUTING}, {I._KEYS}, {_LANDED}, {_LAKE_AFTER}, {_RELOADED}, "
    + checks_sql.QUALITY_SUITE_SQL.strip()[len("WITH "):])
