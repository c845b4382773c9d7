"""Per user-day marts: keyed activity, the daily summary and health metrics.

The summary aggregates each side before joining, so the join sees at most one
row per key on both sides and cannot fan out. Both aggregates are hash
partitioned on (user_id, day); the join then reuses that partitioning and adds
no exchange of its own. Partial (map-side) aggregation absorbs hot keys such as
a shared account with many rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwell.functions.keys import user_day_id
from trackwell.schemas import ACTIVITY_MEASURES, ACTIVITY_STAGED, SLEEP_MEASURES

SUMMARY_COLUMNS = ACTIVITY_STAGED + SLEEP_MEASURES + ["user_day_id"]


def user_daily_activity(staged_activity: DataFrame) -> DataFrame:
    """Staged activity with its user-day key; repeated user-days are kept."""
    return staged_activity.select(
        *ACTIVITY_STAGED,
        user_day_id(F.col("user_id"), F.col("activity_date")).alias("user_day_id"))


def activity_per_user_day(staged_activity: DataFrame) -> DataFrame:
    """Sum of each activity measure per (user_id, activity_date); NULL keys group together."""
    return (staged_activity.groupBy("user_id", "activity_date")
            .agg(*[F.sum(m).alias(m) for m in ACTIVITY_MEASURES]))


def sleep_per_user_day(staged_sleep: DataFrame) -> DataFrame:
    """Sum of each sleep measure per user-night, keyed like activity for the join.

    Nights with a NULL key can never match an activity day, so they are dropped
    before the shuffle.
    """
    return (staged_sleep.where(F.col("user_id").isNotNull() & F.col("sleep_date").isNotNull())
            .groupBy("user_id", F.col("sleep_date").alias("activity_date"))
            .agg(*[F.sum(m).alias(m) for m in SLEEP_MEASURES]))


def daily_user_summary(staged_activity: DataFrame, staged_sleep: DataFrame) -> DataFrame:
    """One row per user and activity day: activity sums and that night's sleep sums."""
    activity = activity_per_user_day(staged_activity)
    sleep = sleep_per_user_day(staged_sleep)
    joined = activity.join(sleep, ["user_id", "activity_date"], "left")
    return joined.select(
        *ACTIVITY_STAGED, *SLEEP_MEASURES,
        user_day_id(F.col("user_id"), F.col("activity_date")).alias("user_day_id"))


def sleep_efficiency(asleep, in_bed):
    """Minutes asleep over minutes in bed, exact, rounded half away from zero to 4 places.

    NULL unless time in bed is positive and minutes asleep are known; not capped
    at 1. Both operands are widened to decimal(20,0) so the quotient keeps 18
    exact fractional digits before the final rounding.
    """
    ratio = asleep.cast("decimal(20,0)") / in_bed.cast("decimal(20,0)")
    return F.when((in_bed > 0) & asleep.isNotNull(),
                  F.round(ratio, 4)).cast("decimal(38,4)")


def daily_health_metrics(summary: DataFrame) -> DataFrame:
    """Daily summary plus sleep efficiency, placed just before the user-day key."""
    return summary.select(
        *ACTIVITY_STAGED, *SLEEP_MEASURES,
        sleep_efficiency(F.col("total_minutes_asleep"), F.col("total_time_in_bed"))
        .alias("sleep_efficiency_ratio"),
        "user_day_id")


def sleep_only_days(staged_activity: DataFrame, staged_sleep: DataFrame) -> DataFrame:
    """User-nights with sleep rows but no activity row, which the summary drops."""
    nights = (staged_sleep.where(F.col("user_id").isNotNull() & F.col("sleep_date").isNotNull())
              .groupBy("user_id", "sleep_date")
              .agg(F.count(F.lit(1)).alias("sleep_rows"),
                   F.sum("total_minutes_asleep").alias("total_minutes_asleep")))
    # Distinct keys combine map-side first, so a user-day repeated many times
    # (a shared account) reaches the anti-join as one row.
    active_days = (staged_activity
                   .where(F.col("user_id").isNotNull() & F.col("activity_date").isNotNull())
                   .select("user_id", F.col("activity_date").alias("sleep_date"))
                   .distinct())
    return nights.join(active_days, ["user_id", "sleep_date"], "left_anti").select(
        "user_id", "sleep_date", "sleep_rows", "total_minutes_asleep")


def restated_days(activity: DataFrame, sleep: DataFrame, new_activity: DataFrame, new_sleep: DataFrame) -> DataFrame:
    """User-days of the health metrics that staged ``new_*`` rows would add or change.

    Sums of sums are the sums of all rows, so the present rows are summed once
    per user-day and serve both results.
    """
    activity = activity_per_user_day(activity)
    sleep = sleep_per_user_day(sleep).withColumnRenamed("activity_date", "sleep_date")
    before = daily_health_metrics(daily_user_summary(activity, sleep))
    after = daily_health_metrics(daily_user_summary(activity.unionByName(new_activity), sleep.unionByName(new_sleep)))
    measures = [name for name in before.columns if name not in ("user_id", "activity_date", "user_day_id")]
    both = after.alias("after").join(
        before.withColumn("known", F.lit(True)).alias("before"),
        F.col("after.user_id").eqNullSafe(F.col("before.user_id"))
        & F.col("after.activity_date").eqNullSafe(F.col("before.activity_date")), "left")
    same = F.lit(True)
    for name in measures:
        same = same & F.col(f"after.{name}").eqNullSafe(F.col(f"before.{name}"))
    shown = ["total_steps", "total_minutes_asleep", "sleep_efficiency_ratio"]
    return both.where(F.col("known").isNull() | ~same).select(
        "after.user_id", "after.activity_date", F.when(F.col("known"), "changed").otherwise("new").alias("change"),
        *[F.col(f"{side}.{name}").alias(f"{name}_{side}") for name in shown for side in ("before", "after")])
