"""What an append would restate, against two full builds, and uploads of files that share a key."""

from __future__ import annotations
from trackwell.operators import ingest


def test_files_that_share_a_key_are_judged_in_name_order(spark):
    """Made-up exports: the second name cleans to the first one's key."""
    body = lambda steps: bytearray(f"Id,ActivityDate,TotalSteps\n1,01/02/2026,{steps}\n".encode())
    files = spark.createDataFrame(
        [(f"/drop/{name}", name, len(body(steps)), body(steps)) for name, steps in
         [("daily_activity a.csv", 5), ("daily_activity!a.csv", 6), ("daily_activity_a.csv", 6)]],
        "path string, file_name string, length long, content binary")
    stored = spark.createDataFrame([("raw/activity/date=2026-01-02/daily_activity_a.csv", body(6))], "key string, content binary")
    manifest = spark.createDataFrame([], "s3_key string, checksum string")
    actions = {r.file_name: r.action for r in ingest.upload_plan(files, manifest, stored).collect()}
    # The stored object equals the second file, but the first one has replaced it by then.
    assert actions == {"daily_activity a.csv": "upload", "daily_activity!a.csv": "upload", "daily_activity_a.csv": "skip"}
