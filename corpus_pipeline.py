"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables)`` and works on all that the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwell.llm import decontamination, line_spread, near_duplicates, packing, toxicity
from trackwell.llm.queries import SEQUENCE_TOKENS
from trackwell.llm.tables import saved
from trackwell.llm.tokens import tokenizer_path
from trackwell.sources.tables import read_table

MAX_TOXICITY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model scores below ``MAX_TOXICITY``; it learns from the labelled ones."""
    model = toxicity.fit(docs, read_table(spark, tables, "labels"))
    rows = toxicity.with_scores(docs, model, "_toxicity")
    return rows.where(f"_toxicity < {MAX_TOXICITY}").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without lines that recur on many sites."""
    return line_spread.remove_widespread_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal or similar texts."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_boilerplate_lines),
    ("near deduplication", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one starts."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
