"""Audits of the raw tables against themselves and the ingest manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwell.schemas import SOURCE_FILE


def repeated_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Per source file: distinct rows occurring more than once, and the surplus copies.

    Rows are equal when every column is (NULLs equal each other, text compares
    exactly). Grouping by the whole row combines partially on each task first.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.where(F.col("_copies") > 1)
            .groupBy(SOURCE_FILE)
            .agg(F.count(F.lit(1)).alias("repeated_rows"),
                 F.sum(F.col("_copies") - 1).alias("extra_rows"))
            .select(F.lit(table_name).alias("table_name"), SOURCE_FILE,
                    "repeated_rows", "extra_rows"))


def repeated_raw_rows(activity_raw: DataFrame, sleep_raw: DataFrame) -> DataFrame:
    return (repeated_rows(activity_raw, "daily_activity")
            .unionByName(repeated_rows(sleep_raw, "sleep")))


def rows_per_source_file(raw: DataFrame, table_name: str) -> DataFrame:
    return (raw.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("table_rows"))
            .select(F.lit(table_name).alias("table_name"), SOURCE_FILE, "table_rows"))


def manifest_row_reconciliation(activity_raw: DataFrame, sleep_raw: DataFrame,
                                ingest_manifest: DataFrame) -> DataFrame:
    """Source files whose row count in a raw table differs from the manifest's, or has none."""
    per_file = (rows_per_source_file(activity_raw, "daily_activity")
                .unionByName(rows_per_source_file(sleep_raw, "sleep")))
    recorded = ingest_manifest.select(F.col("source_filename").alias(SOURCE_FILE),
                                      F.col("row_count").alias("manifest_rows"))
    joined = per_file.join(recorded, SOURCE_FILE, "left")
    return (joined.where(F.col("manifest_rows").isNull()
                         | (F.col("manifest_rows") != F.col("table_rows")))
            .select("table_name", SOURCE_FILE, "table_rows", "manifest_rows"))
