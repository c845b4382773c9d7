"""Ordered landing decisions against a sequential simulation, on random collisions.

File names and bodies are made up for the test; several names clean to one
lake key, bodies repeat, and the stored manifest and lake start in random
states.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest

from trackwell.operators import ingest

HEADER = "Id,ActivityDate,TotalSteps\n"
# Names that differ only in characters the lake name replaces with "_".
SPELLINGS = ["daily activity_{k}.csv", "daily_activity_{k}.csv", "daily(activity_{k}.csv",
             "daily)activity_{k}.csv", "daily#activity_{k}.csv"]


def _body(variant: int) -> bytes:
    return (HEADER + f"1,1/5/2026,{100 + variant}\n").encode()


def _sha(body: bytes) -> str:
    return hashlib.sha256(body).hexdigest()


def _simulate(files, manifest, objects):
    """Land files one by one in name order; return file name -> action."""
    actions = {}
    state_m, state_o = dict(manifest), dict(objects)
    for name, key, checksum in sorted(files):
        if state_m.get(key) == checksum:
            actions[name] = "skip"
        elif state_o.get(key) == checksum:
            actions[name] = "sync_manifest"
            state_m[key] = checksum
        else:
            actions[name] = "upload"
            state_m[key] = checksum
            state_o[key] = checksum
    return actions


@pytest.mark.parametrize("seed", [17, 3, 99])
def test_upload_plan_matches_sequential_landing(spark, seed):
    rng = random.Random(seed)
    stamp = dt.datetime(2026, 7, 1)
    drop_rows, files, manifest, objects, lake_rows, manifest_rows = [], [], {}, {}, [], []
    for k in range(12):
        key = f"raw/activity/date=2026-01-05/daily_activity_{k}.csv"
        for spelling in rng.sample(SPELLINGS, rng.randint(1, 4)):
            name = spelling.format(k=k)
            body = _body(rng.randint(0, 2))
            drop_rows.append((f"/drop/{name}", name, stamp, len(body), body))
            files.append((name, key, _sha(body)))
        if rng.random() < 0.5:
            manifest[key] = _sha(_body(rng.randint(0, 2)))
            manifest_rows.append((key, "earlier.csv", manifest[key], None, stamp, 10))
        if rng.random() < 0.5:
            body = _body(rng.randint(0, 2))
            objects[key] = _sha(body)
            lake_rows.append((key, body, len(body), stamp))
    drop = spark.createDataFrame(
        drop_rows, "path string, file_name string, modified_at timestamp, length bigint, "
                   "content binary")
    upload_manifest = spark.createDataFrame(
        manifest_rows, "s3_key string, source_filename string, checksum string, etag string, "
                       "uploaded_at timestamp, byte_size bigint")
    lake = spark.createDataFrame(
        lake_rows, "key string, content binary, byte_size bigint, modified_at timestamp")
    got = {r.file_name: r.action
           for r in ingest.upload_plan(drop, upload_manifest, lake).collect()}
    assert got == _simulate(files, manifest, objects)
