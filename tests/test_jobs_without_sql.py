"""Jobs whose results carry load times or new run ids, checked by brute force in Python."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from trackwell.plans import operations


def _now():
    return dt.datetime.now()


def _drop_rows(spark, tables):
    return {r.file_name: bytes(r.content)
            for r in spark.read.parquet(f"{tables}/drop_files.parquet").collect()}


def test_direct_run_records_one_successful_run(spark, sf001):
    started = _now() - dt.timedelta(seconds=5)
    rows = operations.direct_run(spark, sf001).collect()
    assert len(rows) == 1
    run = rows[0]
    assert run.status == "success" and run.error_summary is None
    assert started <= run.started_at <= run.finished_at
    assert len(run.run_id) == 36
