"""Structured Streaming versions of staging, daily summaries, volume counts and run status.

Raw rows arrive as a file stream. Map-only staging writes to Parquet file
sinks, which commit exactly once through their metadata log. Aggregations run
in ``update`` mode with their state in the checkpoint, and each micro-batch's
updated rows are written by ``foreachBatch`` to a folder named after the batch
id, replacing any earlier attempt of that same batch; the current table is
the latest row per key. A restarted query resumes from its checkpoint, so
rows are neither lost nor counted twice.

No watermark is set: late rows may belong to any earlier day, so state is
kept for every key (one row per user-day or date, the size of the output
itself).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwell.operators import daily, runs, staging
from trackwell.schemas import ACTIVITY_MEASURES, ACTIVITY_STAGED, SLEEP_MEASURES


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files (schema from the table).

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _file_sink(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _upsert_sink(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert sink: each key's row from its latest batch."""
    batches = spark.read.parquet(out)
    values = [c for c in batches.columns if c not in (*keys, "batch_id")]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


# -- staging ---------------------------------------------------------------------------

def start_activity_staging(raw: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Stage a raw activity stream into ``out/staged`` and quarantine into ``out/bad_rows``."""
    return [
        _file_sink(staging.stage_activity(raw), f"{out}/staged", f"{checkpoint}/staged",
                   available_now),
        _file_sink(staging.activity_bad_rows(raw), f"{out}/bad_rows", f"{checkpoint}/bad_rows",
                   available_now),
    ]


# -- daily summary --------------------------------------------------------------------------

def _summary_inputs(activity_raw: DataFrame, sleep_raw: DataFrame) -> DataFrame:
    """Staged activity and sleep rows in one shape, tagged by kind, keyed by user-day."""
    act = staging.stage_activity(activity_raw).select(
        "user_id", F.col("activity_date").alias("day"), F.lit(1).alias("_activity_rows"),
        *ACTIVITY_MEASURES, *[F.lit(None).cast("int").alias(m) for m in SLEEP_MEASURES])
    slp = (staging.stage_sleep(sleep_raw)
           .where(F.col("user_id").isNotNull() & F.col("sleep_date").isNotNull())
           .select("user_id", F.col("sleep_date").alias("day"), F.lit(0).alias("_activity_rows"),
                   *[F.lit(None).cast(t).alias(m) for m, t in
                     zip(ACTIVITY_MEASURES, ["int", "decimal(10,2)", "int", "int", "int", "int", "int"])],
                   *SLEEP_MEASURES))
    return act.unionByName(slp)


def start_daily_summary(activity_raw: DataFrame, sleep_raw: DataFrame, out: str,
                        checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Running per-user-day sums of both streams, plus quarantine of unreadable rows."""
    sums = (_summary_inputs(activity_raw, sleep_raw)
            .groupBy("user_id", "day")
            .agg(F.sum("_activity_rows").alias("_activity_rows"),
                 *[F.sum(m).alias(m) for m in ACTIVITY_MEASURES + SLEEP_MEASURES]))
    return [
        _upsert_sink(sums, f"{out}/sums", f"{checkpoint}/sums", available_now),
        _file_sink(staging.activity_bad_rows(activity_raw), f"{out}/activity_bad_rows",
                   f"{checkpoint}/activity_bad_rows", available_now),
        _file_sink(staging.sleep_bad_rows(sleep_raw), f"{out}/sleep_bad_rows",
                   f"{checkpoint}/sleep_bad_rows", available_now),
    ]


def daily_summary_table(spark: SparkSession, out: str) -> DataFrame:
    """The daily user summary from the running sums: user-days with activity rows."""
    sums = latest_rows(spark, f"{out}/sums", ["user_id", "day"])
    return (sums.where(F.col("_activity_rows") > 0)
            .select(F.col("user_id"), F.col("day").alias("activity_date"),
                    *ACTIVITY_MEASURES, *SLEEP_MEASURES)
            .select(*ACTIVITY_STAGED, *SLEEP_MEASURES,
                    daily.user_day_id(F.col("user_id"), F.col("activity_date"))
                    .alias("user_day_id")))


# -- volume counts and run status -------------------------------------------------------------

def start_volume_counts(activity_raw: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    counts = (staging.stage_activity(activity_raw)
              .groupBy(F.col("activity_date").alias("metric_date"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    return _upsert_sink(counts, out, checkpoint, available_now)


def start_run_status(events: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Per run: earliest event time and the terminal event with the highest seq."""
    terminal = (F.col("step") == "run") & F.col("status").isin(runs.TERMINAL_STATUSES)
    folded = events.groupBy("run_id").agg(
        F.min("ts").alias("started_at"),
        F.max(F.when(terminal, F.struct("seq", "ts", "status", "error_summary"))).alias("_end"))
    return _upsert_sink(folded, out, checkpoint, available_now)


def run_status_table(spark: SparkSession, out: str) -> DataFrame:
    state = latest_rows(spark, out, ["run_id"])
    return state.select(
        "run_id", "started_at", F.col("_end.ts").alias("finished_at"),
        F.coalesce(F.col("_end.status"), F.lit("running")).alias("status"),
        F.col("_end.error_summary").alias("error_summary"))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
