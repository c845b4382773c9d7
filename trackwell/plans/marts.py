"""Jobs over a tables folder: staged tables, marts and cohort views.

Each job takes a session and the folder holding the input tables, and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwell.operators import cohort, daily, habits, staging, volume
from trackwell.plans.models import Models
from trackwell.sources.tables import ACTIVITY_EXPORT, Tables, read_table, tasks_for


def models_for(spark: SparkSession, tables_dir: str) -> Models:
    tables = Tables(spark, tables_dir)
    return Models(tables.activity(), tables.sleep())


def stg_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).stg_daily_activity


def stg_sleep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).stg_sleep


def activity_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).activity_bad_rows


def sleep_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).sleep_bad_rows


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return staging.raw_column_profile(tables.activity(), tables.sleep())


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).user_daily_activity


def daily_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).daily_user_summary


def daily_health_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).daily_health_metrics


def user_baseline_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).user_baseline_activity


def user_activity_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).user_activity_deviation


def activity_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).activity_volume_anomaly


def sleep_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).sleep_volume_anomaly


def sleep_only_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = models_for(spark, tables_dir)
    return daily.sleep_only_days(models.stg_daily_activity, models.stg_sleep)


def active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.approx_users_per_date(models_for(spark, tables_dir).stg_daily_activity)


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.date_bounds(models_for(spark, tables_dir).user_activity_deviation)


def cohort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.cohort_rows(models_for(spark, tables_dir).user_activity_deviation)


def cohort_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.cohort_trend(models_for(spark, tables_dir).user_activity_deviation)


def cohort_trend_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.cohort_trend_approx(models_for(spark, tables_dir).user_activity_deviation)


def latest_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cohort.cohort_rows(models_for(spark, tables_dir).user_activity_deviation)
    # The export has at least as many rows, and counting them reads no column.
    tasks = tasks_for(read_table(spark, tables_dir, ACTIVITY_EXPORT), cohort.USER_DAYS_PER_TASK)
    return cohort.latest_kpis(cohort.daily_counts(rows, tasks=tasks))


def activity_by_sleep_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps relative to personal baseline, per full hours slept in the night of the same date."""
    models = models_for(spark, tables_dir)
    return habits.activity_by_sleep_hours(cohort.cohort_rows(models.user_activity_deviation), models.daily_user_summary)


def below_baseline_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days that users spent below 0.8 of their own baseline."""
    return habits.below_baseline_spells(cohort.cohort_rows(models_for(spark, tables_dir).user_activity_deviation))
