"""Shared steps of the corpus operators: saved tables and keys of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwell.session import new_run_folder


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to a new folder of the shared checkpoint folder, and read from there.

    Later steps read the same rows again without computing them, also after
    the loss of an executor.
    """
    folder = new_run_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def text_key(text: str = "text") -> Column:
    """A 128-bit key of a text (null: empty); equal texts have equal keys."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))
