"""Reading the input tables: raw exports, drop-folder files, lake objects, manifests.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder. Reads are lazy, so filters and column selections reach the Parquet
scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACTIVITY_EXPORT = "activity_export"
SLEEP_EXPORT = "sleep_export"
DROP_FILES = "drop_files"
LAKE_OBJECTS = "lake_objects"
INGEST_MANIFEST = "ingest_manifest"
UPLOAD_MANIFEST = "upload_manifest"
RUN_EVENTS = "run_events"

# Small rows compress so well that one split can hold many millions of them.
TASK_ROWS = 2_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tasks_for(df: DataFrame, task_rows: int) -> int:
    """Tasks for a pass over all rows of ``df``: one per core at least, none with many more than ``task_rows``."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // task_rows))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over more tasks when it yields fewer splits than there are cores, or very large ones.

    Raw exports and file bodies are CPU-heavy to parse. A table with enough
    splits is returned unchanged (no shuffle); one held in a single row group
    would otherwise be parsed by one task. Rows are dealt by a number of their
    own: a plain ``repartition`` sorts each split first, which takes memory for
    all its rows at once.
    """
    tasks = tasks_for(df, TASK_ROWS)
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, F.monotonically_increasing_id())
    return df


class Tables:
    """The named input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def activity(self) -> DataFrame:
        return spread(self.read(ACTIVITY_EXPORT))

    def sleep(self) -> DataFrame:
        return spread(self.read(SLEEP_EXPORT))

    def drop_files(self) -> DataFrame:
        return spread(self.read(DROP_FILES))

    def lake_objects(self) -> DataFrame:
        return spread(self.read(LAKE_OBJECTS))

    def ingest_manifest(self) -> DataFrame:
        return self.read(INGEST_MANIFEST)

    def upload_manifest(self) -> DataFrame:
        return self.read(UPLOAD_MANIFEST)

    def run_events(self) -> DataFrame:
        return self.read(RUN_EVENTS)
