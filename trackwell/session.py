"""Spark session settings and the shared work folder.

Every job in this library is a plain DataFrame plan, so the only settings that
matter are the ones that keep results exact and plans adaptive: ANSI casts, a
UTC session zone, adaptive query execution (runtime broadcast choice,
partition coalescing and skew-join splitting), and a RocksDB state store for
streaming aggregations.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per user-day or date) lives off-heap and spills.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "trackwell",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from the session's ``spark.checkpoint.dir``; the cluster names it. A
    session running in local mode without one gets a scratch folder, since
    its executors share the driver's disk; on a cluster it is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="trackwell-"))
        folder = context.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables "
            "need a shared folder that every executor can reach")
    return folder.rstrip("/")


def checkpointed(df):
    """``df`` computed once and written to the shared checkpoint folder (lineage cut)."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to one job run."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
