"""Assigning records to weighted shards so that few of them move when shards are added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwell.llm.numbering import number_rows, with_blocks
from trackwell.session import new_run_folder


def _draw(key: Column, shard: Column, weight: Column) -> Column:
    """An exponential waiting time with rate ``weight``, fixed by the key and the shard."""
    bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / weight


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) whose draw for ``key`` is the smallest.

    A shard wins in proportion to its weight. Adding a shard leaves all other
    draws as they are, so a key stays or moves to the new shard. Null keys
    share one shard.
    """
    rates = F.array(*[F.lit(float(w)) for w in weights])
    draws = F.transform(rates, lambda weight, shard: F.struct(
        _draw(key, shard, weight).alias("draw"), shard.alias("shard")))
    return F.array_min(draws)["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float],
                  grown_weights: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is the shard under ``grown_weights``, for planning a move;
    null without them. The records are written once to the shared folder, so
    pass only the columns that the shard table needs; columns of ``records``
    named like the added ones are replaced. An empty table gives an empty result.
    """
    spark = records.sparkSession
    grown = rendezvous_shard(F.col(key), grown_weights) if grown_weights else F.lit(None).cast("int")
    folder = new_run_folder(spark, "shards")
    (with_blocks(records.withColumns({"shard": rendezvous_shard(F.col(key), weights), "grown_shard": grown}))
     .write.parquet(folder))
    return number_rows(spark.read.parquet(folder), "shard", [key], "slot")
