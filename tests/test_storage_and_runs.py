"""Warehouse versions, the lake store, header alignment, and rerun behaviour of loads.

Every file body here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from trackwell.operators import ingest
from trackwell.sources.drop_folder import read_drop_folder
from trackwell.sources.lake import LakeStore


def _drop(spark, files):
    stamp = dt.datetime(2026, 7, 1)
    return spark.createDataFrame(
        [(f"/drop/{name}", name, stamp, len(body), body) for name, body in files],
        "path string, file_name string, modified_at timestamp, length bigint, content binary")


def test_lake_store_keeps_hidden_names(spark, tmp_path):
    base = spark.createDataFrame(
        [("raw/activity/date=2026-01-01/a.csv", b"old", 3, dt.datetime(2026, 1, 1))],
        "key string, content binary, byte_size bigint, modified_at timestamp")
    lake = LakeStore(spark, str(tmp_path / "lake"), base=base)
    lake.write(spark.createDataFrame(
        [("raw/activity/date=2026-01-01/a.csv", b"new"),
         ("raw/activity/date=2026-01-02/_partial.csv", b"x")], "key string, content binary"))
    got = {r.key: bytes(r.content) for r in lake.objects().collect()}
    assert got == {"raw/activity/date=2026-01-01/a.csv": b"new",
                   "raw/activity/date=2026-01-02/_partial.csv": b"x"}


ACTIVITY_HEADER = (b"Id,ActivityDate,TotalSteps,TotalDistance,VeryActiveMinutes,"
                   b"FairlyActiveMinutes,LightlyActiveMinutes,SedentaryMinutes,Calories\n")


def _activity_file(day: str, steps: int) -> bytes:
    return ACTIVITY_HEADER + f"1,{day},{steps},1.0,1,1,1,1,1\n".encode()


def test_drop_folder_reader(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "daily_activity_1.csv").write_bytes(b"a,b\n1,2\n")
    (folder / "notes.CSV").write_bytes(b"x\n")
    files = {r.file_name: r for r in read_drop_folder(spark, str(folder)).collect()}
    assert set(files) == {"daily_activity_1.csv"}
    assert bytes(files["daily_activity_1.csv"].content) == b"a,b\n1,2\n"
    assert ingest.file_catalog(read_drop_folder(spark, str(folder))).first().checksum == \
        "492d5ea496056f1a6a6592241032fab764c321596317930b4fa0e1e8bc3b7470"
    with pytest.raises(FileNotFoundError):
        read_drop_folder(spark, str(tmp_path / "missing"))
