"""Reference SQL (DuckDB dialect) for ingest planning and lake inventory.

Each constant states what one job returns, over views named after the input
tables. Bodies are split into non-blank lines and fields on commas, which
reads the exports exactly as long as no field is quoted.
"""

from __future__ import annotations

_LINES = "list_filter(string_split_regex(decode(content), '\\r?\\n'), lambda x: x <> '')"

_MDY = ("(CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        "AND NOT starts_with(split_part({v}, '/', 3), '0000') "
        "THEN CAST(try_strptime({v}, '%m/%d/%Y') AS DATE) END)")
_MDY_CLOCK = ("(CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} "
              "[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]') "
              "AND NOT starts_with(split_part({v}, '/', 3), '0000') "
              "THEN CAST(try_strptime(upper({v}), '%m/%d/%Y %I:%M:%S %p') AS DATE) END)")


def _lenient(dataset: str, value: str) -> str:
    return (f"(CASE WHEN {dataset} = 'daily_activity' THEN {_MDY.format(v=value)} "
            f"WHEN {dataset} = 'sleep' THEN {_MDY_CLOCK.format(v=value)} END)")


_CATALOG = """catalog AS (
  SELECT file_name, path, length AS byte_size, sha256(content) AS checksum, content,
         regexp_replace(file_name, '\\.csv$', '') AS stem
  FROM drop_files WHERE suffix(file_name, '.csv'))"""

_ROUTING = """routing AS (
  SELECT file_name,
         CASE WHEN contains(lower(stem), 'daily') AND contains(lower(stem), 'activity') THEN 'daily_activity'
              WHEN contains(lower(stem), 'sleep') THEN 'sleep' END AS lake_dataset,
         CASE WHEN clean = '' THEN NULL
              WHEN contains(clean, 'daily') AND contains(clean, 'activity') THEN 'daily_activity'
              WHEN contains(clean, 'sleep') THEN 'sleep' ELSE clean END AS direct_table,
         CASE WHEN clean = '' THEN 'invalid_identifier' END AS error
  FROM (SELECT *, trim(regexp_replace(regexp_replace(lower(trim(stem)), '[^a-z0-9_]', '_', 'g'),
                                      '_+', '_', 'g'), '_') AS clean
        FROM catalog))"""


def _date_range(source: str, name_col: str, dataset_expr: str) -> str:
    """Per body: has the date column, least and greatest lenient date."""
    return f"""(
  SELECT {name_col}, ds, p > 0 AS has_date_column,
         list_min(dates) AS min_date, list_max(dates) AS max_date
  FROM (SELECT {name_col}, ds, p,
               list_transform(recs, lambda r: CASE WHEN p > 0 THEN
                   {_lenient('ds', "string_split(r, ',')[p]")} END) AS dates
        FROM (SELECT {name_col}, ds, lines[2:] AS recs,
                     coalesce(list_position(string_split(lines[1], ','),
                              CASE ds WHEN 'daily_activity' THEN 'ActivityDate'
                                      WHEN 'sleep' THEN 'SleepDay' END), 0) AS p
              FROM (SELECT {name_col}, {dataset_expr} AS ds, {_LINES} AS lines FROM {source}))))"""


_KEYS = f"""keys AS (
  SELECT file_name, ds AS lake_dataset,
         CASE WHEN err IS NULL THEN min_date END AS partition_date,
         CASE WHEN err IS NULL THEN
           'raw/' || CASE ds WHEN 'daily_activity' THEN 'activity' ELSE 'sleep' END ||
           '/date=' || strftime(min_date, '%Y-%m-%d') || '/' ||
           regexp_replace(file_name, '[^A-Za-z0-9._-]', '_', 'g') END AS lake_key,
         err AS error
  FROM (SELECT *, CASE WHEN NOT has_date_column THEN 'missing_date_column'
                       WHEN min_date IS NULL THEN 'no_parseable_date' END AS err
        FROM {_date_range("(SELECT c.file_name, c.content, r.lake_dataset FROM catalog c "
                          "JOIN routing r USING (file_name) WHERE r.lake_dataset IS NOT NULL)",
                          "file_name", "lake_dataset")}))"""

# Files sharing a key are decided in name order. A file is skip when the manifest
# it meets holds its checksum: for the first file the stored manifest row, for
# later ones the previous file's record (upload and sync record it, skip means it
# was already there). The object it meets is the last earlier non-skip file's
# body, or the stored object.
_PLAN = """ordered AS (
  SELECT k.file_name, k.lake_key, c.checksum, k.error,
         row_number() OVER (PARTITION BY k.lake_key ORDER BY k.file_name) AS pos,
         lag(c.checksum) OVER (PARTITION BY k.lake_key ORDER BY k.file_name) AS prev_checksum,
         (SELECT max(m.checksum) FROM upload_manifest m WHERE m.s3_key = k.lake_key) AS m0,
         (SELECT lower(sha256(o.content)) FROM lake_objects o WHERE o.key = k.lake_key) AS o0
  FROM keys k JOIN catalog c USING (file_name) WHERE k.error IS NULL),
skips AS (
  SELECT *, coalesce(CASE WHEN pos = 1 THEN m0 ELSE prev_checksum END = checksum, false)
              AS is_skip
  FROM ordered),
met AS (
  SELECT *, coalesce(last_value(CASE WHEN NOT is_skip THEN lower(checksum) END IGNORE NULLS)
                       OVER (PARTITION BY lake_key ORDER BY file_name
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), o0) AS o_met
  FROM skips),
plan AS (
  SELECT file_name, lake_key, checksum,
         CASE WHEN is_skip THEN 'skip' WHEN o_met = lower(checksum) THEN 'sync_manifest'
              ELSE 'upload' END AS action,
         error
  FROM met
  UNION ALL
  SELECT file_name, lake_key, checksum, NULL AS action, error
  FROM keys JOIN catalog USING (file_name) WHERE error IS NOT NULL)"""

_WITH = f"WITH {_CATALOG}, {_ROUTING}, {_KEYS}, {_PLAN}"

FILE_CATALOG_SQL = f"WITH {_CATALOG} SELECT file_name, path, byte_size, checksum FROM catalog"
FILE_ROUTING_SQL = f"WITH {_CATALOG}, {_ROUTING} SELECT * FROM routing"
LAKE_KEYS_SQL = f"{_WITH} SELECT * FROM keys"
UPLOAD_PLAN_SQL = f"{_WITH} SELECT * FROM plan"

PENDING_LOADS_SQL = f"""{_WITH}
SELECT c.file_name, r.direct_table, c.checksum,
       CAST(greatest(len({_LINES}) - 1, 0) AS BIGINT) AS row_count
FROM catalog c JOIN routing r USING (file_name)
WHERE NOT EXISTS (SELECT 1 FROM ingest_manifest m
                  WHERE m.source_filename = c.file_name AND m.checksum = c.checksum)"""

LAKE_KEY_COLLISIONS_SQL = f"""{_WITH}
SELECT k.lake_key, k.file_name, c.checksum,
       k.file_name = max(k.file_name) OVER (PARTITION BY k.lake_key) AS prevails
FROM keys k JOIN catalog c USING (file_name)
WHERE k.error IS NULL
  AND k.lake_key IN (SELECT lake_key FROM keys WHERE error IS NULL
                     GROUP BY lake_key HAVING count(*) > 1)"""

PENDING_REPORT_SQL = f"""{_WITH}
SELECT list_sort(list(file_name)) AS candidates,
       list_sort(coalesce(list(file_name) FILTER (WHERE action = 'upload'), [])) AS pending_upload,
       CAST([] AS VARCHAR[]) AS pending_load,
       list_sort(coalesce(list(file_name || ': ' || error) FILTER (WHERE error IS NOT NULL), []))
         AS errors,
       count(*) FILTER (WHERE action = 'upload') > 0 AS has_pending_upload,
       false AS has_pending_load
FROM plan"""

_OBJECTS = """objs AS (
  SELECT key, content, split_part(key, '/', 2) AS dataset,
         CASE WHEN starts_with(key, 'raw/activity/') THEN 'daily_activity'
              WHEN starts_with(key, 'raw/sleep/') THEN 'sleep' END AS ds_name,
         TRY_CAST(regexp_extract(key, '(^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE)
           AS partition_date,
         regexp_extract(key, '([^/]*)$', 1) AS file_name
  FROM lake_objects WHERE suffix(lower(key), '.csv'))"""

BATCH_FINGERPRINT_SQL = f"""WITH {_OBJECTS}
SELECT 's3_bulk::' || ds_name AS source_filename,
       sha256(array_to_string(list_sort(list(key)), '|') || '|' || CAST(sum(n) AS VARCHAR))
         AS checksum,
       CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT key, ds_name, greatest(len({_LINES}) - 1, 0) AS n FROM objs
      WHERE ds_name IS NOT NULL)
GROUP BY ds_name"""

LAKE_OBJECT_ROWS_SQL = f"""WITH {_OBJECTS}
SELECT key, dataset, partition_date,
       coalesce(string_split(({_LINES})[1], ','), CAST([] AS VARCHAR[])) AS header,
       CAST(greatest(len({_LINES}) - 1, 0) AS BIGINT) AS data_rows
FROM objs"""

STALE_LAKE_OBJECTS_SQL = f"""WITH {_OBJECTS},
g AS (SELECT dataset, file_name, count(*) AS copies, count(DISTINCT partition_date) AS dates,
             max(partition_date) AS newest FROM objs GROUP BY dataset, file_name)
SELECT o.key, o.dataset, o.file_name, o.partition_date, CAST(g.copies AS BIGINT) AS copies,
       coalesce(o.partition_date = g.newest, false) AS newest
FROM objs o JOIN g USING (dataset, file_name) WHERE g.dates > 1"""

MISSING_LAKE_OBJECTS_SQL = """
SELECT s3_key, source_filename, checksum, uploaded_at FROM upload_manifest
WHERE s3_key NOT IN (SELECT key FROM lake_objects)"""

LAKE_PARTITION_SPREAD_SQL = f"""WITH {_OBJECTS}
SELECT r.key, o.partition_date, r.min_date, r.max_date,
       CAST(r.max_date - o.partition_date AS INTEGER) AS days_after_partition,
       coalesce(r.min_date = o.partition_date, false) AS matches_partition
FROM {_date_range("(SELECT * FROM objs WHERE ds_name IS NOT NULL)", "key", "ds_name")} r
JOIN objs o USING (key)"""
