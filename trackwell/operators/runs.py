"""Run history folded from step events.

A tracked run writes events: ``run``/``running`` at its start, ``started`` and
``success``/``failure`` for each step (with ``duration_ms``), and a terminal
``run`` event. Folding is a per-run aggregation of order-insensitive
functions (min, max over a struct led by ``seq``), so repeated or
out-of-order events give the same result and the aggregation combines
partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwell.operators.quantiles import exact_quantiles

TERMINAL_STATUSES = ["success", "failure"]
TRACKED_STEPS = ["ingest", "build_models"]
RUN_HISTORY_COLUMNS = ["run_id", "started_at", "finished_at", "status", "error_summary"]


def run_history(events: DataFrame) -> DataFrame:
    """One row per run: start, finish, outcome (``running`` without a terminal event), error text."""
    terminal = (F.col("step") == "run") & F.col("status").isin(TERMINAL_STATUSES)
    last_terminal = F.max(F.when(terminal, F.struct(
        F.col("seq"), F.col("ts"), F.col("status"), F.col("error_summary"))))
    folded = events.groupBy("run_id").agg(F.min("ts").alias("started_at"),
                                          last_terminal.alias("_end"))
    return folded.select(
        "run_id", "started_at",
        F.col("_end.ts").alias("finished_at"),
        F.coalesce(F.col("_end.status"), F.lit("running")).alias("status"),
        F.col("_end.error_summary").alias("error_summary"))


def step_duration_summary(events: DataFrame) -> DataFrame:
    """Per step: runs that finished it, runs that failed it, median and max duration."""
    outcomes = (events.where(F.col("step").isin(TRACKED_STEPS)
                             & F.col("status").isin(TERMINAL_STATUSES))
                .select("run_id", "step", "status", "seq", "ts", "duration_ms",
                        "error_summary")
                .distinct())
    counts = outcomes.groupBy("step").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == "failure", F.col("run_id"))).alias("failures"),
        F.max("duration_ms").alias("max_duration_ms"))
    medians = exact_quantiles(outcomes, ["step"], "duration_ms", [0.5], ["median_duration_ms"])
    return (counts.join(medians, "step", "left")
            .select("step", "runs", "failures",
                    F.col("median_duration_ms").cast("double").alias("median_duration_ms"),
                    "max_duration_ms"))
