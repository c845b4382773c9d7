"""Token ids as Parquet files: one row per document, its ids in a list column.

The files hold documents in ascending ``doc_id`` order. Ids are dictionary
encoded in small row groups, and the writer adds page indexes, so a reader can
fetch the ids of a few documents, or only the metadata columns, without
reading the rest. Each row carries its place inside its file part; a sum over
parts gives its place in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from trackwell.llm.tokens import text_encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10

COLUMNS = "doc_id long, part int, first long, n_tokens long, tokens array<int>"


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Ids of every whole text in ``doc_id`` order, with each row's place in its part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = text_encoder(tokenizer), 0
        for whole in batches:
            documents = encoder.documents(text.as_py() for text in whole.column("text"))
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = list(islice(documents, batch.num_rows))
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("part"), pa.array(first + ends[:-1], pa.int64()),
                     pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    ["doc_id", "part", "first", "n_tokens", "tokens"])
                first += int(ends[-1])

    # The row's own number breaks ties, so that repeats of one doc_id can be spread too.
    ordered = (documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row"))
    return (ordered.select("doc_id", "text", F.spark_partition_id().alias("part"))
            .mapInArrow(encode, COLUMNS))


def write_token_files(documents: DataFrame, tokenizer: str, folder: str) -> None:
    """Write the ids of all ``documents`` (``doc_id`` and ``text`` are used) to a new ``folder``.

    A null text counts as empty and holds only the end id. Null ids come
    first; repeated rows are written once each.
    """
    (encode_documents(documents, tokenizer).write
     .option("compression", "zstd")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens``; ``start`` counts the ids of all documents before it.

    Columns that aren't selected aren't read.
    """
    rows = spark.read.schema(COLUMNS).parquet(folder)
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before")))
    # One row for each file part, so the ids themselves stay where they were read.
    return (rows.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("ids_before") + F.col("first")).alias("start"), "n_tokens", "tokens"))


def token_checksums(token_rows: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, over the ids as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ends = tokens.offsets.to_numpy()
            ids = memoryview(tokens.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (token_rows.select("doc_id", "start", "n_tokens", "tokens")
            .mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long"))
