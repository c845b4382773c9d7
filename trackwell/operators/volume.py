"""Data-volume monitoring: rows per date and a trailing-average anomaly flag.

Counting is a partial aggregation (one small row per date and task before the
shuffle). The trailing window then runs over one row per observed date, a
table bounded by the calendar rather than by the data, so its single ordered
partition stays small at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_per_date(df: DataFrame, date_col: str) -> DataFrame:
    """Rows per value of ``date_col`` (repeats included); NULL dates form one row."""
    return (df.groupBy(F.col(date_col).alias("metric_date"))
              .agg(F.count(F.lit(1)).alias("row_count")))


def departs_more_than(count: Column, frame_sum: Column, frame_rows: Column,
                      threshold_tenths: int) -> Column:
    """``|count - s/n| / (s/n) > threshold`` evaluated exactly in integers.

    With the frame sum ``s`` and size ``n`` this is ``10*|count*n - s| > t*s``
    for a threshold of ``t`` tenths, so a departure of exactly the threshold is
    never flagged.
    """
    lhs = F.abs(count * frame_rows - frame_sum) * F.lit(10)
    return lhs > frame_sum * F.lit(threshold_tenths)


def volume_anomalies(df: DataFrame, date_col: str, lookback: int = 7,
                     threshold: float = 0.3) -> DataFrame:
    """Per observed date: row count, mean of the previous ``lookback`` counts, anomaly flag.

    Dates are ordered ascending with NULL last; missing calendar dates are not
    filled. The flag is false when the trailing average is NULL or 0.
    """
    tenths = round(threshold * 10)
    if abs(tenths - threshold * 10) > 1e-9:
        raise ValueError("threshold must be a whole number of tenths")
    counts = rows_per_date(df, date_col)
    frame = Window.orderBy(F.asc_nulls_last("metric_date")).rowsBetween(-lookback, -1)
    s = F.sum("row_count").over(frame)
    n = F.count("row_count").over(frame)
    with_frame = counts.select("metric_date", "row_count", s.alias("_s"), n.alias("_n"))
    return with_frame.select(
        "metric_date", "row_count",
        F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("trailing_avg_row_count"),
        F.when((F.col("_n") > 0) & (F.col("_s") != 0),
               departs_more_than(F.col("row_count"), F.col("_s"), F.col("_n"), tenths))
         .otherwise(F.lit(False)).alias("row_count_anomaly_flag"))


def approx_users_per_date(staged_activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per activity date, from mergeable HLL sketches.

    Each task builds a fixed-size sketch per date, so memory and shuffle volume
    do not grow with users. Small sets are held exactly by the sketch; at
    ``lg_config_k=14`` the relative standard error of large ones is about 0.8%.
    """
    return (staged_activity.groupBy(F.col("activity_date").alias("metric_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_config_k))
                 .alias("approx_users")))
