"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwell.llm import (centroids, decontamination, html_text, line_spread, near_duplicates, packing, personal_data,
                           search, sharding, token_files, toxicity, warc)
from trackwell.llm.tokens import tokenizer_path
from trackwell.session import new_run_folder
from trackwell.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SHARDS = 24


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"),
                                  tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS)


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token-id files; report each document's place and checksum as read back."""
    folder = new_run_folder(spark, "token-ids")
    token_files.write_token_files(read_table(spark, tables, "documents"),
                                  tokenizer_path("word_bpe_49k.json"), folder)
    return token_files.token_checksums(token_files.read_token_files(spark, folder))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return (sharding.assign_shards(sizes, "doc_id", [1.0] * SHARDS, [1.0] * (SHARDS + 1))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and decision for every document, by a model trained on those not held out."""
    documents = read_table(spark, tables, "documents")
    model = toxicity.fit(documents, read_table(spark, tables, "labels"))
    return (toxicity.with_scores(documents.select("doc_id", "text"), model)
            .select("doc_id", toxicity.held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def line_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, without boilerplate lines that recur on many sites."""
    return line_spread.remove_widespread_lines(read_table(spark, tables, "documents"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the share of each that they have."""
    return decontamination.benchmark_matches(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")).drop("text_key")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document, named by the smallest document in it."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables, "documents")).select("doc_id", "class_id")


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read_table(spark, tables, "pages")
    return (pages.select("page_id", "url", html_text.extract_main_text().alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def web_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, and report each record as read back."""
    folder = new_run_folder(spark, "archives")
    index = warc.write_archives(read_table(spark, tables, "pages"), folder)
    return warc.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that BM25 ranks first for each document whose id is divisible by 100."""
    documents = read_table(spark, tables, "documents")
    asked = documents.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.top_documents(asked, documents)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of personal data in every document, their counts, and a digest of those that need no context."""
    found = read_table(spark, tables, "documents").select("doc_id", personal_data.personal_data().alias("found"))
    certain = found.withColumn("certain", F.filter("found", lambda span: span.certain))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("certain", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return certain.select("doc_id", *map(number_of, ("email", "ip", "card", "phone")), F.sha2(personal_data.spans_text(F.col("certain")), 256).alias("base_sha256"),
                          personal_data.spans_text(F.col("found")).alias("spans"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding of 64 components, its distance to the centroid, and each cluster's inertia."""
    return centroids.cluster_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding", size=64)
