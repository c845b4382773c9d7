"""Run tracking: step events written to an append-only events table.

A run records ``run``/``running`` before any work, ``started`` and then
``success`` or ``failure`` (with ``duration_ms``) for each step, and a
terminal ``run`` event. ``trackwell.operators.runs.run_history`` folds the
events into one status row per run.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from trackwell.sources.warehouse import Warehouse

EVENTS_TABLE = "run_events"

EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("step", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("duration_ms", T.LongType(), True),
    T.StructField("error_summary", T.StringType(), True),
])


class StepFailed(RuntimeError):
    """A tracked step raised; the run has been closed as a failure."""


class RunTracker:
    """Writes one run's step events to ``run_events`` in a warehouse."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, run_id: str | None = None):
        self.spark = spark
        self.warehouse = warehouse
        self.run_id = run_id or str(uuid.uuid4())
        self._seq = 0

    def _event(self, step: str, status: str, duration_ms: int | None = None,
               error: str | None = None) -> None:
        row = (self.run_id, step, status, dt.datetime.now(dt.timezone.utc), self._seq,
               duration_ms, error)
        self._seq += 1
        self.warehouse.append(self.spark.createDataFrame([row], EVENT_SCHEMA), EVENTS_TABLE)

    def start(self) -> str:
        self._event("run", "running")
        return self.run_id

    @contextmanager
    def step(self, name: str):
        """Log ``started`` then ``success`` or ``failure`` with the step's duration."""
        self._event(name, "started")
        began = time.monotonic()
        try:
            yield
        except Exception as exc:
            elapsed = int((time.monotonic() - began) * 1000)
            text = f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}"
            self._event(name, "failure", elapsed, text)
            raise StepFailed(text) from exc
        self._event(name, "success", int((time.monotonic() - began) * 1000))

    def finish(self, error: str | None = None) -> None:
        self._event("run", "failure" if error else "success", None, error)
