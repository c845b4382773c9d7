"""Streaming jobs over a tables folder, run until all available input is processed.

Each job streams the folder's raw tables through its query with an
``availableNow`` trigger, into sinks and checkpoints in a fresh folder under
the session's shared folder, then returns the table the sinks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwell.plans.loads import LandingErrors, State, run_landing
from trackwell.session import new_run_folder
from trackwell.sources.lake import LakeStore
from trackwell.sources.tables import (ACTIVITY_EXPORT, DROP_FILES, RUN_EVENTS, SLEEP_EXPORT,
                                      Tables, table_path)
from trackwell.sources.warehouse import Warehouse
from trackwell.streaming import jobs as S


def streaming_activity_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_run_folder(spark, "stream")
    raw = S.read_stream(spark, table_path(tables_dir, ACTIVITY_EXPORT))
    S.await_all(S.start_activity_staging(raw, f"{base}/out", f"{base}/checkpoints"))
    return spark.read.parquet(f"{base}/out/staged")


def streaming_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_run_folder(spark, "stream")
    activity = S.read_stream(spark, table_path(tables_dir, ACTIVITY_EXPORT))
    sleep = S.read_stream(spark, table_path(tables_dir, SLEEP_EXPORT))
    S.await_all(S.start_daily_summary(activity, sleep, f"{base}/out", f"{base}/checkpoints"))
    return S.daily_summary_table(spark, f"{base}/out")


def streaming_volume_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_run_folder(spark, "stream")
    activity = S.read_stream(spark, table_path(tables_dir, ACTIVITY_EXPORT))
    S.await_all([S.start_volume_counts(activity, f"{base}/out", f"{base}/checkpoint")])
    return S.latest_rows(spark, f"{base}/out", ["metric_date"])


def streaming_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_run_folder(spark, "stream")
    events = S.read_stream(spark, table_path(tables_dir, RUN_EVENTS))
    S.await_all([S.start_run_status(events, f"{base}/out", f"{base}/checkpoint")])
    return S.run_status_table(spark, f"{base}/out")


def start_drop_landing(spark: SparkSession, drops: DataFrame, lake: LakeStore, state: State,
                       plans: str, checkpoint: str, available_now: bool = True):
    """Land each micro-batch of dropped files; every batch's plan is kept under ``plans``.

    ``drops`` is a stream of file rows, such as ``read_drop_folder_stream``.
    A replayed batch lands the same files again, which the plan turns into
    ``skip`` or ``sync_manifest``, and rewrites the same plan folder.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        try:
            plan = run_landing(spark, batch, lake, state)
        except LandingErrors as failed:
            plan = failed.plan.select("file_name", "lake_key", "action", "error")
        plan.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{plans}/batch_id={batch_id}")

    writer = drops.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_drop_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land drop-folder files as they arrive; returns every landing plan carried out."""
    tables = Tables(spark, tables_dir)
    base = new_run_folder(spark, "stream")
    lake = LakeStore(spark, f"{base}/lake", base=tables.lake_objects())
    state = State(Warehouse(spark, f"{base}/warehouse"),
                  {"upload_manifest": tables.upload_manifest()})
    drops = S.read_stream(spark, table_path(tables_dir, DROP_FILES))
    S.await_all([start_drop_landing(spark, drops, lake, state, f"{base}/plans",
                                    f"{base}/checkpoint")])
    return spark.read.parquet(f"{base}/plans").select("batch_id", "file_name", "lake_key",
                                                       "action", "error")
