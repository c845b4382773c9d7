"""Numbering the rows of groups of any size, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def with_blocks(rows: DataFrame) -> DataFrame:
    """Add ``block``: at most ``BLOCK_ROWS`` neighbouring rows of one partition share a value.

    Write the result before numbering it, so that every later read sees the same blocks.
    """
    return rows.withColumn("block", F.shiftright(F.monotonically_increasing_id(), 16))


def number_rows(written: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a column called ``name``.

    Rows are numbered inside their block; a block starts after the rows that
    earlier blocks hold of its group. Only those counts meet in one task.
    """
    block = W.partitionBy(group, "block")
    before = (W.partitionBy(group).orderBy("block")
              .rowsBetween(W.unboundedPreceding, -1))
    starts = (written.groupBy(group, "block").agg(F.count("*").alias("_rows"))
              .select(group, "block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = written.withColumn("_place", F.row_number().over(block.orderBy(*order)) - 1)
    return (inside.join(starts, [group, "block"])
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_start", "_place", "block"))
