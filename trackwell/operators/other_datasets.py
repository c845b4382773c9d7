"""Exports of other datasets (heart rates, weight logs, journals): one table per cleaned file name, with typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwell.functions.values import MISSING_TOKENS
from trackwell.operators.ingest import direct_table
from trackwell.schemas import DATASETS
from trackwell.sources import csv_bodies as B

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
FLAGS = ["True", "TRUE", "true", "False", "FALSE", "false"]


def other_files(files: DataFrame) -> DataFrame:
    """``table_name, file_name, content`` of the CSV files that hold neither activity nor sleep."""
    table = direct_table(F.col("file_name"))
    return (files.where(F.col("file_name").endswith(".csv")).select(table.alias("table_name"), "file_name", "content")
            .where(~F.col("table_name").isin(*DATASETS)))


def table_columns(files: DataFrame) -> DataFrame:
    """``table_name, column_names``: every distinct header name of a table's files, in code-point order."""
    names = files.select("table_name", F.explode(B.header_names(B.leading_header_line(F.col("content")))).alias("name")).distinct()
    return names.groupBy("table_name").agg(F.array_sort(F.collect_list("name")).alias("column_names"))


def other_records(files: DataFrame, columns: DataFrame) -> DataFrame:
    """``table_name, source_file, column_names, values``: one row per CSV record, its values in the order of the names."""
    largest = files.agg(F.max(F.octet_length("content"))).first()[0] or 0
    rows = B.records(files, "content", ["table_name", "file_name"], largest)

    def value(name: Column) -> Column:
        place = F.array_position("_header", name).cast("int")
        return F.when(place > 0, F.nullif(F.try_element_at("_fields", place), F.lit("")))
    # One row for each table, so records stay where they were parsed instead of meeting by table.
    return rows.join(F.broadcast(columns), "table_name").select("table_name", F.col("file_name").alias("source_file"), "column_names",
                                                   F.transform("column_names", value).alias("values"))


def column_types(records: DataFrame, columns: DataFrame) -> DataFrame:
    """``table_name, column_name, data_type, row_count, null_count``, judged on all values in one aggregation.

    Each test holds for a column if it holds for all its values, so partial results merge in any order.
    """
    value = F.trim("value")
    present = F.when(~value.isin(MISSING_TOKENS), value)
    cells = (records.select("table_name", F.explode(F.arrays_zip("column_names", "values")).alias("cell"))
             .select("table_name", F.col("cell.column_names").alias("column_name"), F.col("cell.values").alias("value"))
             .select("table_name", "column_name", present.alias("value")))
    whole = F.col("value").rlike(WHOLE_NUMBER) & F.col("value").try_cast("bigint").isNotNull()
    judged = cells.groupBy("table_name", "column_name").agg(
        F.count("*").alias("row_count"), F.count_if(F.col("value").isNull()).alias("null_count"),
        F.every(F.coalesce(whole, F.lit(False))).alias("whole"),
        F.every(F.coalesce(F.col("value").rlike(DECIMAL_NUMBER), F.lit(True))).alias("decimal"),
        F.every(F.coalesce(F.col("value").isin(FLAGS), F.lit(True))).alias("flag"))
    all_columns = columns.select("table_name", F.explode("column_names").alias("column_name"))
    data_type = F.when(F.col("whole"), "bigint").when(F.col("decimal"), "double").when(F.col("flag"), "boolean").otherwise("string")
    return all_columns.join(judged, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", data_type.alias("data_type"), F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"))


def typed_table(records: DataFrame, table: str, types: list[tuple[str, str]]) -> DataFrame:
    """One table's records with a column per header name, cast to its type; missing tokens are NULL in all but text columns."""
    rows = records.where(F.col("table_name") == table)
    columns = []
    for place, ((name, data_type), column) in enumerate(zip(types, B.table_names([name for name, _ in types]))):
        text = F.get("values", F.lit(place))
        typed = text if data_type == "string" else F.when(~F.trim(text).isin(MISSING_TOKENS), F.trim(text)).cast(data_type)
        columns.append(typed.alias(column, metadata={"header_name": name} if column != name else {}))
    return rows.select(*columns, "source_file")
