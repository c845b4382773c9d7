"""Jobs over a tables folder: data checks, audits, run history and the model build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwell.operators import audit, quality, runs
from trackwell.plans import build
from trackwell.plans.marts import models_for
from trackwell.plans.models import PublishedModels
from trackwell.plans.tracking import RunTracker, StepFailed
from trackwell.session import checkpointed, new_run_folder
from trackwell.sources.tables import Tables
from trackwell.sources.warehouse import Warehouse


def staged_models_for(spark: SparkSession, tables_dir: str) -> PublishedModels:
    """Models whose two staged tables are parsed once and checkpointed to the shared folder.

    Checks that span several models would otherwise parse the raw exports once
    per model.
    """
    raw = models_for(spark, tables_dir)
    staged = {"stg_daily_activity": checkpointed(raw.stg_daily_activity),
              "stg_sleep": checkpointed(raw.stg_sleep)}
    return PublishedModels(raw.activity_raw, raw.sleep_raw, staged)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = staged_models_for(spark, tables_dir)
    checks = [c for c in quality.DECLARED_CHECKS if c.kind == "not_null"]
    return (quality.run_checks(models.relation, checks)
            .select("model", "column_name", F.col("failures").alias("null_rows")))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = staged_models_for(spark, tables_dir)
    parts = []
    for check in (c for c in quality.DECLARED_CHECKS if c.kind == "unique"):
        df = models.relation(check.model)
        if check.column == "metric_date":
            df = df.withColumn("metric_date", F.date_format("metric_date", "yyyy-MM-dd"))
        parts.append(quality.unique_violations(df, check.column).select(
            F.lit(check.model).alias("model"), F.lit(check.column).alias("column_name"),
            F.col("value").cast("string").alias("value"), "occurrences"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def check_steps_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    uda = models_for(spark, tables_dir).user_daily_activity
    return (quality.range_violations(uda, "total_steps", 0, 100000)
            .select("user_id", "activity_date", "user_day_id", "total_steps"))


def check_sleep_efficiency_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    health = models_for(spark, tables_dir).daily_health_metrics
    return (quality.range_violations(health, "sleep_efficiency_ratio", 0, 1)
            .select("user_id", "activity_date", "sleep_efficiency_ratio"))


def check_baseline_steps_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = staged_models_for(spark, tables_dir)
    parts = [quality.range_violations(models.relation(model), "baseline_steps", 1, None)
             .select(F.lit(model).alias("model"), "user_id", "baseline_steps")
             for model in ("user_baseline_activity", "user_activity_deviation")]
    return parts[0].unionByName(parts[1])


def check_anomaly_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    volume = models_for(spark, tables_dir).activity_volume_anomaly
    return quality.accepted_values_violations(volume, "row_count_anomaly_flag", [True, False])


def check_scoped_deviation_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    dev = models_for(spark, tables_dir).user_activity_deviation
    return (quality.not_null_violations(dev, "steps_pct_of_baseline",
                                        scope="total_steps IS NOT NULL AND baseline_steps > 0")
            .select("user_day_id", "user_id", "total_steps", "baseline_steps"))


def model_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every relation from the raw tables into a fresh warehouse folder.

    The build is a tracked run whose ``build_models`` step records its status
    and duration in the warehouse's event table.
    """
    tables = Tables(spark, tables_dir)
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"))
    tracker = RunTracker(spark, warehouse)
    tracker.start()
    try:
        counts = build.build_models(spark, tables.activity(), tables.sleep(), warehouse, tracker)
    except StepFailed as failed:
        tracker.finish(str(failed))
        raise
    tracker.finish()
    return counts


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the models, then run all declared checks on the written tables."""
    tables = Tables(spark, tables_dir)
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"))
    build.build_models(spark, tables.activity(), tables.sleep(), warehouse)
    return build.quality_suite(build.published_models(warehouse))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_history(Tables(spark, tables_dir).run_events())


def step_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.step_duration_summary(Tables(spark, tables_dir).run_events())


def repeated_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return audit.repeated_raw_rows(tables.activity(), tables.sleep())


def manifest_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return audit.manifest_row_reconciliation(tables.activity(), tables.sleep(),
                                             tables.ingest_manifest())
