"""Splitting CSV bodies into records, against a plain character-by-character reading. All bodies are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from trackwell.sources import csv_bodies as B


def plain_records(text: str) -> list[list[str | None]]:
    """Fields of all lines that aren't blank; a quote opens a field only at its start."""
    rows, row, field, state, blank = [], [], "", "start", True
    for char in text + "\n":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else ("quoted", field + char)
        elif state == "closed" and char == '"':
            state, field = "quoted", field + char
        elif char in "\r\n":
            if not blank:
                rows.append([*row, field or None])
            row, field, state, blank = [], "", "start", True
        elif char == ",":
            row, field, state, blank = [*row, field or None], "", "start", False
        elif char == '"' and state == "start":
            state, blank = "quoted", False
        else:
            state, field, blank = "plain", field + char, False
    if state in ("quoted",):
        rows.append([*row, field.removesuffix("\n") or None])
    return rows


def read(spark, bodies: list[str], chunk_bytes: int) -> list[list[list[str | None]]]:
    files = spark.createDataFrame([(i, bytearray(body.encode())) for i, body in enumerate(bodies)], "i int, content binary")
    _, largest = B.column_names(files, "content")
    found: list[list] = [[] for _ in bodies]
    for row in B.records(files, "content", ["i"], largest, chunk_bytes).collect():
        found[row.i].append([field or None for field in row["_fields"]])
    return found


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 7])
def test_records_are_those_of_a_plain_reading(spark, chunk_bytes):
    draw = random.Random(5)
    parts = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "é🙂", " ", '5" pipe', '"one\n\ntwo, ""x"""', "\n\n"]
    bodies = ["".join(["a,b\n", *(draw.choice(parts) for _ in range(draw.randrange(1, 60)))]) for _ in range(150)]
    bodies += ['n,size\n1,5" pipe\n2,6" pipe\n', "n,size\r1,a\r2,b\r", 'n,"two\nlines"\n1,"x"y\n', "﻿n\n1\n", "only,header", "a\n1"]
    expected = [plain_records(body.removeprefix("﻿"))[1:] for body in bodies]
    key = lambda row: [(value is not None, value or "") for value in row]
    assert [sorted(rows, key=key) for rows in read(spark, bodies, chunk_bytes)] == [sorted(rows, key=key) for rows in expected]


def test_one_large_body_is_parsed_by_many_tasks(spark):
    body = "n,note\n" + "".join(f'{i},"line\n{i}, and ""more"""\n' for i in range(3000))
    files = spark.createDataFrame([("big", bytearray(body.encode()))], "name string, content binary")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would merge chunks as small as these
    try:
        rows = B.records(files, "content", ["name"], len(body), 4096)
        found = rows.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((int(r["_fields"][0]), r["_fields"][1]) for r in found) == [(i, f'line\n{i}, and "more"') for i in range(3000)]
    assert len({r.task for r in found}) > 4


def test_header_names(spark):
    rows = spark.createDataFrame([('Id,"Avg, rate",,Id,id',)], "line string")
    assert rows.select(B.header_names(F.col("line"))).first()[0] == ["Id", "Avg, rate", "Unnamed: 2", "Id.1", "id"]
