"""Upload decisions read each dropped body once, however many branches of their plan need its key."""

from __future__ import annotations

import datetime as dt

from trackwell.operators import ingest


def test_plan_does_not_parse_bodies_again(spark):
    now = dt.datetime(2026, 7, 1)
    # An export made up for this test; its records share days, and one has no readable date.
    body = b"Id,ActivityDate,TotalSteps\n1,7/2/2025,5\n2,7/2/2025,6\n3,junk,7\n4,\"7/1/2025\",8\n"
    drop = spark.createDataFrame([("/drop/daily_activity_1.csv", "daily_activity_1.csv", now, len(body), body)],
                                 "path string, file_name string, modified_at timestamp, length long, content binary")
    manifest = spark.createDataFrame([], "s3_key string, source_filename string, checksum string, etag string, "
                                         "uploaded_at timestamp, byte_size long")
    lake = spark.createDataFrame([], "key string, content binary, byte_size long, modified_at timestamp")
    plan = ingest.upload_plan(drop, manifest, lake)
    assert "array_min" not in plan._jdf.queryExecution().optimizedPlan().toString()
    assert [(row.lake_key, row.action) for row in plan.collect()] == [
        ("raw/activity/date=2025-07-01/daily_activity_1.csv", "upload")]
