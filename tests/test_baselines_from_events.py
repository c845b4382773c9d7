"""Baselines over daily steps derived from the shared events table by a fixed rule.

The derivation is built here for the test; the expected counts and the sum of
baseline medians are published with the test data.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trackwell.operators import baseline, daily

# Activity rows, NULL steps, zero steps, users with a baseline, users with fewer
# than 10 baseline days, and the sum of baseline medians, per scale.
FIGURES = {"sf0.001": (366, 6, 85, 14, 2, 149691.0),
           "sf0.01": (3711, 93, 632, 147, 15, 1305096.0),
           "sf0.1": (37460, 1010, 6338, 1470, 150, 12626380.5)}


def _daily_steps(events):
    day = F.to_date("ts")
    cents = F.floor(F.col("value") * 100 + F.lit(0.5)).cast("bigint")
    grouped = (events.where(F.col("event_type") != "error")
               .groupBy("user_id", day.alias("activity_date"))
               .agg(F.sum(cents).alias("_sum")))
    key = F.col("user_id") + F.dayofmonth("activity_date")
    steps = (F.when(key % 37 == 0, F.lit(None))
             .when((key % 11 == 0) | (F.col("user_id") % 50 == 7), F.lit(0))
             .when((F.col("user_id") % 10 == 3) & (F.dayofmonth("activity_date") > 9), F.lit(0))
             .otherwise(F.col("_sum")))
    return grouped.select(
        "user_id", "activity_date", steps.cast("int").alias("total_steps"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("total_distance", "decimal(10,2)"), ("very_active_minutes", "int"),
           ("fairly_active_minutes", "int"), ("lightly_active_minutes", "int"),
           ("sedentary_minutes", "int"), ("calories", "int")]])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_baselines_match_published_figures(spark, sf001, folder):
    events = spark.read.parquet(f"{sf001.replace('sf0.01', folder)}/events.parquet")
    uda = daily.user_daily_activity(_daily_steps(events))
    rows, null_steps, zero_steps, users, short, median_sum = FIGURES[folder]
    counts = uda.agg(F.count(F.lit(1)), F.count_if(F.col("total_steps").isNull()),
                     F.count_if(F.col("total_steps") == 0)).first()
    assert tuple(counts) == (rows, null_steps, zero_steps)
    bases = baseline.user_baselines(uda).collect()
    assert len(bases) == users
    assert sum(1 for b in bases if b.baseline_active_days < 10) == short
    assert sum(b.baseline_steps for b in bases) == pytest.approx(median_sum, abs=1e-6)


# Sleep rows, user-days with several sleep rows, sleep-only user-days, joined days
# with zero time in bed, and joined days with efficiency above 1, per scale.
SLEEP_FIGURES = {"sf0.001": (240, 47, 10, 1, 4), "sf0.01": (2495, 488, 84, 24, 22),
                 "sf0.1": (24846, 4799, 769, 275, 214)}


def _sleep_rows(events):
    cents = F.floor(F.col("value") * 100 + F.lit(0.5)).cast("bigint")
    asleep = (F.lit(240) + cents % 240).cast("int")
    in_bed = F.when(F.col("event_id") % 53 == 0, F.lit(0)).otherwise(asleep + F.col("event_id") % 60)
    chosen = events.where((F.col("event_type") == "view")
                          | ((F.col("event_type") == "error") & (F.col("event_id") % 4 == 0)))
    return chosen.select("user_id", F.to_date("ts").alias("sleep_date"),
                         F.lit(1).alias("total_sleep_records"),
                         asleep.alias("total_minutes_asleep"),
                         in_bed.cast("int").alias("total_time_in_bed"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_sleep_joins_match_published_figures(spark, sf001, folder):
    events = spark.read.parquet(f"{sf001.replace('sf0.01', folder)}/events.parquet")
    activity, sleep = _daily_steps(events), _sleep_rows(events)
    rows, repeated, sleep_only, zero_bed, above_one = SLEEP_FIGURES[folder]
    assert sleep.count() == rows
    assert (sleep.groupBy("user_id", "sleep_date").count().where("count > 1").count()
            == repeated)
    assert daily.sleep_only_days(activity, sleep).count() == sleep_only
    health = daily.daily_health_metrics(daily.daily_user_summary(activity, sleep))
    assert health.where(F.col("total_time_in_bed") == 0).count() == zero_bed
    assert health.where(F.col("sleep_efficiency_ratio") > 1).count() == above_one
