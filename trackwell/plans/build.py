"""Materializing the model graph, and checking what was built.

``build_models`` writes every relation in dependency order and makes each
later model read the tables already written, so every stage scans Parquet
instead of recomputing its inputs, and lineage stays short. Relations of one
dependency level are independent and are written by concurrent Spark jobs.
Marts are replaced in full, so a rebuild is idempotent.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trackwell.operators import quality
from trackwell.plans.models import RELATIONS, PublishedModels
from trackwell.plans.tracking import RunTracker
from trackwell.sources.warehouse import Warehouse

BUILD_STEP = "build_models"
ROW_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                                 T.StructField("row_count", T.LongType(), False)])


# Relations by dependency level: each level reads only tables of earlier levels.
BUILD_LEVELS = [
    ["stg_daily_activity", "stg_sleep", "activity_bad_rows", "sleep_bad_rows"],
    ["user_daily_activity", "daily_user_summary", "mart_data_volume_anomaly"],
    ["mart_daily_health_metrics", "user_baseline_activity"],
    ["user_activity_deviation"],
]
BUILD_THREADS = 4


def _build(spark: SparkSession, activity_raw: DataFrame, sleep_raw: DataFrame,
           warehouse: Warehouse, threads: int = BUILD_THREADS) -> DataFrame:
    published: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}

    def write(models: PublishedModels, name: str) -> tuple[str, DataFrame, int]:
        warehouse.write(models.relation(name), name)
        table = warehouse.read(name)
        return name, table, table.count()

    with ThreadPoolExecutor(max_workers=threads) as pool:
        for level in BUILD_LEVELS:
            models = PublishedModels(activity_raw, sleep_raw, dict(published))
            for name, table, rows in pool.map(lambda n: write(models, n), level):
                published[name] = table
                counts[name] = rows
    for name in ("stg_daily_activity", "stg_sleep"):
        published[name].createOrReplaceTempView(name)
    return spark.createDataFrame([(name, counts[name]) for name, _ in RELATIONS],
                                 ROW_COUNT_SCHEMA)


def build_models(spark: SparkSession, activity_raw: DataFrame, sleep_raw: DataFrame,
                 warehouse: Warehouse, tracker: RunTracker | None = None) -> DataFrame:
    """Write staging, marts and quarantine tables; return rows per built relation.

    With a tracker the build is logged as one ``build_models`` step event.
    """
    if tracker is None:
        return _build(spark, activity_raw, sleep_raw, warehouse)
    with tracker.step(BUILD_STEP):
        return _build(spark, activity_raw, sleep_raw, warehouse)


def published_models(warehouse: Warehouse) -> PublishedModels:
    """Models backed by the tables a build wrote."""
    tables = {name: warehouse.read(name) for name, _ in RELATIONS}
    return PublishedModels(tables["stg_daily_activity"], tables["stg_sleep"], tables)


def quality_suite(models: PublishedModels) -> DataFrame:
    """All declared checks against the given (built) models, one row per check."""
    return quality.run_checks(models.relation, quality.DECLARED_CHECKS)
