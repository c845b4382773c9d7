"""Typed tables of other datasets, from made-up files."""

from __future__ import annotations
from trackwell.operators import other_datasets as O
from trackwell.sources import tables


def test_records_of_one_table_do_not_meet_in_one_task(spark):
    files = spark.createDataFrame([("weight", f"weight_{i}.csv", bytearray(b"Id,Kg\n1,70\n2,80\n")) for i in range(4)],
                                  "table_name string, file_name string, content binary")
    records = O.other_records(files, O.table_columns(files).localCheckpoint())
    assert sorted(tuple(r["values"]) for r in records.collect()) == [("1", "70")] * 4 + [("2", "80")] * 4
    assert "SortMergeJoin" not in records._jdf.queryExecution().sparkPlan().toString()


def test_small_scans_are_dealt_without_sorting_them(spark):
    dealt = tables.spread(spark.range(0, 1000, 1, 2))
    assert "RoundRobinPartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()
    sizes = [len(part) for part in dealt.rdd.glom().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and sum(sizes) == 1000 and max(sizes) < 250


def test_scans_of_many_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    assert tables.spread(spark.range(0, 1000, 1, 8)).rdd.getNumPartitions() == 20
    assert tables.spread(spark.range(0, 300, 1, 8)).rdd.getNumPartitions() == 8
