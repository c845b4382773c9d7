"""Loading dropped exports of other datasets into typed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwell.operators import other_datasets as O
from trackwell.plans.loads import LoadError
from trackwell.session import checkpointed, new_run_folder
from trackwell.sources.tables import read_table, spread
from trackwell.sources.warehouse import Warehouse


def load_other_datasets(files: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Write one typed table per cleaned file name; return all records and the judged columns.

    Only column names and types reach the driver. Tables whose files hold only a header line are written without rows.
    """
    if files.where("file_name LIKE '%.csv'").isEmpty():
        raise LoadError("the drop folder holds no CSV file")
    chosen = O.other_files(files)
    columns = checkpointed(O.table_columns(chosen))
    records = checkpointed(O.other_records(chosen, columns))
    types = checkpointed(O.column_types(records, columns))
    by_table: dict[str, list[tuple[str, str]]] = {}
    for row in types.orderBy("table_name", "column_name").collect():
        by_table.setdefault(row.table_name, []).append((row.column_name, row.data_type))
    for table, typed in by_table.items():
        warehouse.write(O.typed_table(records, table, typed), table)
    return records, types


def _load(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, tables, "drop_files").unionByName(read_table(spark, tables, "site_drop_files"))
    return load_other_datasets(spread(files), Warehouse(spark, new_run_folder(spark, "warehouse")))


def direct_ingest_other_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the other datasets, as loaded, with its table, file and column names."""
    return _load(spark, tables)[0]


def other_table_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The type, rows and missing values of every column of the other datasets' tables."""
    return _load(spark, tables)[1]
