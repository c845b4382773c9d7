"""Personal step baselines and each day's deviation from them.

The baseline is the median of a user's first ``days`` active rows. The rank
filter plans as a ``WindowGroupLimit``: every map task keeps only its first
``days`` rows per user before the shuffle, so even an account holding a large
share of all rows sends at most ``days`` rows per task to its reducer, and the
median is taken over a bounded list.

The deviation join is many-to-one on ``user_id``. Baselines grow with the number
of users, so the caller decides how they are joined (``joins.as_lookup``);
unmarked, adaptive execution picks a broadcast from runtime sizes when they are
small, and otherwise splits skewed user partitions of the activity side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwell.schemas import ACTIVITY_STAGED

BASELINE_COLUMNS = ["baseline_steps", "baseline_start_date", "baseline_end_date",
                    "baseline_active_days"]


def user_baselines(daily_activity: DataFrame, days: int = 14) -> DataFrame:
    """Per user: first/last date, row count and exact median steps of the first active rows.

    Active rows have ``total_steps > 0``. Rows are ordered by date (NULL dates
    last), then steps; repeated rows count separately.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    order = Window.partitionBy("user_id").orderBy(
        F.asc_nulls_last("activity_date"), F.asc_nulls_last("total_steps"))
    first_rows = (daily_activity.where(F.col("total_steps") > 0)
                  .select("user_id", "activity_date", "total_steps")
                  .withColumn("active_day_rank", F.row_number().over(order))
                  .where(F.col("active_day_rank") <= days))
    return (first_rows.groupBy("user_id")
            .agg(F.min("activity_date").alias("baseline_start_date"),
                 F.max("activity_date").alias("baseline_end_date"),
                 F.count(F.lit(1)).alias("baseline_active_days"),
                 F.percentile(F.col("total_steps"), F.lit(0.5)).alias("baseline_steps"))
            .select("user_id", "baseline_start_date", "baseline_end_date",
                    "baseline_active_days", "baseline_steps"))


def user_activity_deviation(daily_activity: DataFrame, baselines: DataFrame) -> DataFrame:
    """Each keyed activity row with its user's baseline, ratio, difference and window flag."""
    # Rows without a user have no baseline; past the join they don't meet in one task.
    known = daily_activity.where(F.col("user_id").isNotNull()).join(baselines, "user_id", "left")
    joined = known.unionByName(daily_activity.where(F.col("user_id").isNull()), allowMissingColumns=True)
    steps = F.col("total_steps")
    base = F.col("baseline_steps")
    in_window = F.col("activity_date").between(F.col("baseline_start_date"),
                                               F.col("baseline_end_date"))
    return joined.select(
        *ACTIVITY_STAGED, "user_day_id", *BASELINE_COLUMNS,
        F.when(base != 0, steps / base).alias("steps_pct_of_baseline"),
        (steps - base).alias("steps_delta_from_baseline"),
        F.coalesce(in_window, F.lit(False)).alias("is_baseline_window"))
