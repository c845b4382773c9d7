"""Ingest decisions as set operations over the drop folder, the lake and the manifests.

The drop folder and the lake are DataFrames of files (name or key, bytes,
size, time). Every decision -- routing, partition date, lake key, upload or
reload -- is a column over those tables or a join with a manifest; nothing
loops over files on the driver, and bodies are read inside the task that
holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwell.functions.keys import clean_identifier, clean_object_name
from trackwell.functions.values import lenient_mdy_clock_date, lenient_mdy_date
from trackwell.operators.joins import broadcast_if_small
from trackwell.session import checkpointed
from trackwell.sources import csv_bodies as B

LAKE_FOLDERS = {"daily_activity": "activity", "sleep": "sleep"}
DATE_COLUMNS = {"daily_activity": "ActivityDate", "sleep": "SleepDay"}
BULK_PREFIX = "s3_bulk::"


# -- catalog and routing -------------------------------------------------------

def file_catalog(drop_files: DataFrame) -> DataFrame:
    """CSV files of the drop folder (names ending in exactly ``.csv``) with size and SHA-256."""
    return (drop_files.where(F.col("file_name").endswith(".csv"))
            .select("file_name", "path", F.col("length").alias("byte_size"),
                    F.sha2(F.col("content"), 256).alias("checksum")))


def _stem(file_name: Column) -> Column:
    return F.regexp_replace(file_name, r"\.csv$", "")


def lake_dataset(file_name: Column) -> Column:
    """``daily_activity`` if the lower-cased stem has both daily and activity, else
    ``sleep`` if it has sleep, else NULL (the lake skips the file)."""
    stem = F.lower(_stem(file_name))
    return (F.when(stem.contains("daily") & stem.contains("activity"), F.lit("daily_activity"))
            .when(stem.contains("sleep"), F.lit("sleep")))


def direct_table(file_name: Column) -> Column:
    """Table a direct load writes: a known dataset, else the cleaned stem; NULL if empty."""
    clean = clean_identifier(_stem(file_name))
    return (F.when(clean == "", F.lit(None).cast("string"))
            .when(clean.contains("daily") & clean.contains("activity"), F.lit("daily_activity"))
            .when(clean.contains("sleep"), F.lit("sleep"))
            .otherwise(clean))


def file_routing(catalog: DataFrame) -> DataFrame:
    table = direct_table(F.col("file_name"))
    return catalog.select(
        "file_name", lake_dataset(F.col("file_name")).alias("lake_dataset"),
        table.alias("direct_table"),
        F.when(table.isNull(), F.lit("invalid_identifier")).alias("error"))


# -- dates inside bodies ----------------------------------------------------------

def _lenient_date(dataset: Column, text: Column) -> Column:
    return (F.when(dataset == "daily_activity", lenient_mdy_date(text))
            .when(dataset == "sleep", lenient_mdy_clock_date(text)))


def body_date_range(files: DataFrame, content_col: str, dataset_col: str,
                    keep: list[str]) -> DataFrame:
    """Per body: whether its dataset's date column exists, and the least/greatest parseable date.

    Computed inside each file's row with array functions, so no shuffle.
    """
    dataset = F.col(dataset_col)
    date_name = (F.when(dataset == "daily_activity", F.lit(DATE_COLUMNS["daily_activity"]))
                 .when(dataset == "sleep", F.lit(DATE_COLUMNS["sleep"])))

    def dates_at(lines: Column, position: Column) -> Column:
        # Many records share a day, so each distinct text is read as a date once.
        texts = F.transform(B.data_lines(lines), lambda line: F.try_element_at(B.fields(line), position))
        dates = F.transform(F.array_distinct(F.when(position > 0, texts)), lambda text: _lenient_date(dataset, text))
        return B.bound(dates, lambda dates: F.struct((position > 0).alias("has_date_column"), F.array_min(dates).alias("min_date"),
                                                     F.array_max(dates).alias("max_date")))

    def date_range(lines: Column) -> Column:
        place = F.array_position(B.header_names(B.header_line(lines)), date_name)
        return B.bound(F.coalesce(place, F.lit(0)).cast("int"), lambda position: dates_at(lines, position))
    ranges = files.select(*keep, B.bound(B.body_lines(F.col(content_col)), date_range).alias("_range"))
    return ranges.select(*keep, "_range.*")


def lake_key(dataset: Column, partition_date: Column, file_name: Column) -> Column:
    folder = F.when(dataset == "daily_activity", F.lit("activity")).when(dataset == "sleep",
                                                                          F.lit("sleep"))
    return F.concat(F.lit("raw/"), folder, F.lit("/date="),
                    F.date_format(partition_date, "yyyy-MM-dd"), F.lit("/"),
                    clean_object_name(file_name))


def lake_keys(drop_files: DataFrame) -> DataFrame:
    """Lake-bound files with their partition date (least parseable date) and lake key."""
    bound = (drop_files.where(F.col("file_name").endswith(".csv"))
             .select("file_name", "content", lake_dataset(F.col("file_name")).alias("lake_dataset"))
             .where(F.col("lake_dataset").isNotNull()))
    ranges = body_date_range(bound, "content", "lake_dataset", ["file_name", "lake_dataset"])
    error = (F.when(~F.col("has_date_column"), F.lit("missing_date_column"))
             .when(F.col("min_date").isNull(), F.lit("no_parseable_date")))
    keyed = ranges.select("file_name", "lake_dataset", error.alias("error"),
                          F.col("min_date").alias("_d"))
    return keyed.select(
        "file_name", "lake_dataset",
        F.when(F.col("error").isNull(), F.col("_d")).alias("partition_date"),
        F.when(F.col("error").isNull(),
               lake_key(F.col("lake_dataset"), F.col("_d"), F.col("file_name"))).alias("lake_key"),
        "error")


# -- lake change detection ------------------------------------------------------------

def _key_state(plan: DataFrame, upload_manifest: DataFrame, lake_objects: DataFrame,
               drop_files: DataFrame) -> DataFrame:
    """Add, per file, the manifest's checksum at its key and the stored object's SHA-256.

    Lake objects are hashed only where a candidate file targets their key: the
    candidate keys (one per dropped file, size-checked) are broadcast to a
    semi-join on the lake listing, so object bodies are filtered where they are
    read and never cross a shuffle.
    """
    recorded = (upload_manifest.groupBy(F.col("s3_key").alias("lake_key"))
                .agg(F.max("checksum").alias("_m_checksum")))
    targets = plan.where(F.col("error").isNull()).select(F.col("lake_key").alias("key")).distinct()
    # One key per dropped file at most: the file listing's row count bounds it.
    stored = (lake_objects.join(broadcast_if_small(targets, bound=drop_files.select("path")),
                                "key", "left_semi")
              .select(F.col("key").alias("lake_key"),
                      F.lower(F.sha2(F.col("content"), 256)).alias("_o_checksum")))
    return plan.join(recorded, "lake_key", "left").join(stored, "lake_key", "left")


def _decide(checksum: Column, manifest_checksum: Column, object_checksum: Column) -> Column:
    return (F.when(manifest_checksum == checksum, F.lit("skip"))
            .when(object_checksum == F.lower(checksum), F.lit("sync_manifest"))
            .otherwise(F.lit("upload")))


def upload_plan(drop_files: DataFrame, upload_manifest: DataFrame,
                lake_objects: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per lake-bound file: ``skip``, ``sync_manifest`` or ``upload`` (NULL with an error).

    Skip when the upload manifest has the key with the file's checksum; else
    record only when the lake object at the key has the same SHA-256 (case
    ignored); else upload. Landing applies files one after another, so a file
    that shares its key with an earlier name meets the record and object that
    the earlier file leaves. Per key, the files (few: only names that clean
    alike share a key) are folded in code-point order with ``aggregate``.

    Keys and checksums are short rows that several branches of the plan read,
    so they are computed once; each branch would otherwise parse or hash every
    body again. Keys passed in should be computed already, too.
    """
    keys = keys if keys is not None else checkpointed(lake_keys(drop_files))
    catalog = checkpointed(file_catalog(drop_files).select("file_name", "checksum"))
    plan = _key_state(keys.join(catalog, "file_name"), upload_manifest, lake_objects, drop_files)
    errors = plan.where(F.col("error").isNotNull()).select(
        "file_name", "lake_key", "checksum", F.lit(None).cast("string").alias("action"), "error")
    per_key = (plan.where(F.col("error").isNull())
               .groupBy("lake_key")
               .agg(F.array_sort(F.collect_list(F.struct("file_name", "checksum"))).alias("_files"),
                    F.first("_m_checksum").alias("_m"), F.first("_o_checksum").alias("_o")))
    init = F.struct(F.col("_m").alias("m"), F.col("_o").alias("o"),
                    F.array().cast("array<struct<file_name:string,action:string>>").alias("done"))

    def step(acc, f):
        action = _decide(f["checksum"], acc["m"], acc["o"])
        return F.struct(
            F.when(action == "skip", acc["m"]).otherwise(f["checksum"]).alias("m"),
            F.when(action == "upload", F.lower(f["checksum"])).otherwise(acc["o"]).alias("o"),
            F.concat(acc["done"], F.array(F.struct(f["file_name"].alias("file_name"),
                                                   action.alias("action")))).alias("done"))

    folded = per_key.select("lake_key", F.inline(F.aggregate("_files", init, step)["done"]))
    decided = (folded.join(catalog, "file_name")
              .select("file_name", "lake_key", "checksum", "action",
                      F.lit(None).cast("string").alias("error")))
    return decided.unionByName(errors)


def lake_key_collisions(drop_files: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Valid lake-bound files sharing one lake key; the last name by code point prevails."""
    keys = keys if keys is not None else lake_keys(drop_files)
    valid = keys.where(F.col("error").isNull()).select("lake_key", "file_name")
    shared = (valid.groupBy("lake_key").agg(F.count(F.lit(1)).alias("_files"),
                                           F.max("file_name").alias("_last"))
              .where(F.col("_files") > 1))
    catalog = file_catalog(drop_files).select("file_name", "checksum")
    return (valid.join(shared, "lake_key").join(catalog, "file_name")
            .select("lake_key", "file_name", "checksum",
                    (F.col("file_name") == F.col("_last")).alias("prevails")))


# -- direct-load change detection -----------------------------------------------------------

def pending_loads(drop_files: DataFrame, ingest_manifest: DataFrame | None,
                  use_manifest: bool = True) -> DataFrame:
    """Catalogued files the direct load must (re)load: no manifest row with name and checksum."""
    catalog = file_catalog(drop_files)
    routed = file_routing(catalog).select("file_name", "direct_table")
    counts = (drop_files.where(F.col("file_name").endswith(".csv"))
              .select("file_name", B.record_count(B.body_lines(F.col("content"))).alias("row_count")))
    pending = catalog.select("file_name", "checksum")
    if use_manifest and ingest_manifest is not None:
        loaded = ingest_manifest.select(F.col("source_filename").alias("file_name"), "checksum")
        pending = pending.join(loaded, ["file_name", "checksum"], "left_anti")
    return (pending.join(routed, "file_name").join(counts, "file_name")
            .select("file_name", "direct_table", "checksum", "row_count"))


# -- lake inventory -------------------------------------------------------------------------

def csv_objects(lake_objects: DataFrame) -> DataFrame:
    return lake_objects.where(F.lower(F.col("key")).endswith(".csv"))


def _key_dataset(key: Column) -> Column:
    return F.when(key.startswith("raw/activity/"), F.lit("daily_activity")).when(
        key.startswith("raw/sleep/"), F.lit("sleep"))


def _key_partition_date(key: Column) -> Column:
    text = F.regexp_extract(key, r"(^|/)date=(\d{4}-\d{2}-\d{2})(/|$)", 2)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def batch_fingerprint(lake_objects: DataFrame) -> DataFrame:
    """Per lake dataset: SHA-256 of its sorted keys joined by ``|``, then ``|`` and total rows.

    The key list is metadata (one short string per object), gathered per
    dataset by one aggregation.
    """
    objects = (csv_objects(lake_objects)
               .select(_key_dataset(F.col("key")).alias("dataset"), "key",
                       B.record_count(B.body_lines(F.col("content"))).alias("_rows"))
               .where(F.col("dataset").isNotNull()))
    per_dataset = objects.groupBy("dataset").agg(
        F.array_sort(F.collect_list("key")).alias("_keys"),
        F.sum("_rows").alias("row_count"))
    text = F.concat(F.array_join("_keys", "|"), F.lit("|"), F.col("row_count").cast("string"))
    return per_dataset.select(F.concat(F.lit(BULK_PREFIX), "dataset").alias("source_filename"),
                              F.sha2(text, 256).alias("checksum"),
                              F.col("row_count").cast("bigint"))


def lake_object_rows(lake_objects: DataFrame) -> DataFrame:
    """Per CSV lake object: dataset folder, partition date, header names and record count."""
    objects = csv_objects(lake_objects)
    lines = B.body_lines(F.col("content"))
    staged = objects.select("key", lines.alias("_lines"))
    with_names = staged.select("key", B.header_names(B.header_line(F.col("_lines"))).alias("_header"),
                               B.record_count(F.col("_lines")).alias("data_rows"))
    return with_names.select(
        "key", F.get(F.split(F.col("key"), "/"), F.lit(1)).alias("dataset"),
        _key_partition_date(F.col("key")).alias("partition_date"),
        F.coalesce(F.col("_header"), F.array().cast("array<string>")).alias("header"),
        "data_rows")


def stale_lake_objects(lake_objects: DataFrame) -> DataFrame:
    """Objects whose dataset and file name recur under another date folder."""
    objects = csv_objects(lake_objects).select(
        "key", F.get(F.split(F.col("key"), "/"), F.lit(1)).alias("dataset"),
        F.element_at(F.split(F.col("key"), "/"), -1).alias("file_name"),
        _key_partition_date(F.col("key")).alias("partition_date"))
    groups = objects.groupBy("dataset", "file_name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition_date").alias("_dates"),
        F.max("partition_date").alias("_newest"))
    return (objects.join(groups.where(F.col("_dates") > 1), ["dataset", "file_name"])
            .select("key", "dataset", "file_name", "partition_date", "copies",
                    F.coalesce(F.col("partition_date") == F.col("_newest"), F.lit(False))
                    .alias("newest")))


def missing_lake_objects(upload_manifest: DataFrame, lake_objects: DataFrame) -> DataFrame:
    """Upload-manifest rows whose object key is absent from the lake (keys only are read)."""
    keys = lake_objects.select(F.col("key").alias("s3_key"))
    return (upload_manifest.join(keys, "s3_key", "left_anti")
            .select("s3_key", "source_filename", "checksum", "uploaded_at"))


def lake_partition_spread(lake_objects: DataFrame) -> DataFrame:
    """Per lake object: its date folder against the days it really holds."""
    objects = (csv_objects(lake_objects)
               .select("key", "content", _key_dataset(F.col("key")).alias("_dataset"))
               .where(F.col("_dataset").isNotNull()))
    ranges = body_date_range(objects, "content", "_dataset", ["key"])
    partition = _key_partition_date(F.col("key"))
    return ranges.select(
        "key", partition.alias("partition_date"), "min_date", "max_date",
        F.datediff("max_date", partition).alias("days_after_partition"),
        F.coalesce(F.col("min_date") == partition, F.lit(False)).alias("matches_partition"))
