"""Exact top-k search by BM25: documents stay where they are read, queries come to them.

Statistics (number of documents, average length, document frequencies) are
global, so scores don't depend on how documents are dealt over tasks. Queries
are written once to the shared folder. Each task indexes its documents in
shards of bounded size, reads the queries block by block for every shard, and
passes on a document only if it is among the ``k`` best that the task has seen
for a query. Texts are never shuffled, and memory depends on neither the
number of documents nor that of queries but for ``k`` scores a query.

Every query is compared with every document, so the work grows with the
product of their numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from trackwell.llm.shingles import codes_of
from trackwell.llm.tables import saved
from trackwell.session import new_run_folder
from trackwell.sources.storage import arrow_uri, open_folder, qualified_path
from trackwell.sources.tables import spread

K1, B = 1.2, 0.75
SHARD_WORDS = 4_000_000
QUERY_BLOCK = 1_000
RARE_IDF = 4.0
"""Words in fewer than about one of 50 documents have few postings in a shard, which are added all at once."""

RESULT = "query_id long, doc_id long, score double"


def _text_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The id in the first column and one hash per word, for each row whose lower-case text is in the second.

    Words lie between ASCII white space. Hashes have 64 bits, so different words practically never share one.
    """
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield row, codes_of(b" ".join((text.as_py() or b"").split())).view(np.int64)


def _word_statistics(texts: DataFrame) -> DataFrame:
    """``word, texts, length``: in how many texts each word occurs; a row without a word has the number and length of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, texts, length, size = [], 0, 0, 0

        def counted() -> pa.RecordBatch:
            words, times = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())]), pa.array(np.r_[times, texts]),
                 pa.array(np.r_[np.zeros(len(words), np.int64), length])], ["word", "texts", "length"])
        for _, codes in _text_codes(batches):
            waiting.append(np.unique(codes))
            texts, length, size = texts + 1, length + len(codes), size + len(waiting[-1])
            if size >= SHARD_WORDS:
                yield counted()
                waiting, texts, length, size = [], 0, 0, 0
        if waiting:
            yield counted()

    return texts.mapInArrow(count, "word long, texts long, length long").groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("length").alias("length"))


def _query_words(queries: DataFrame) -> DataFrame:
    """``query_id, word``: the distinct words of every query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_id, codes in _text_codes(batches):
            words = np.unique(codes)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), query_id, np.int64)), pa.array(words)], ["query_id", "word"])

    return queries.mapInArrow(split, "query_id long, word long")


class ShardIndex:
    """Postings of some documents by word."""

    def __init__(self, doc_ids: list[int], texts: list[np.ndarray], average: float):
        self.doc_ids = np.array(doc_ids, np.int64)
        counted = [np.unique(text, return_counts=True) for text in texts]
        sizes = np.array([len(words) for words, _ in counted])
        words, times = (np.concatenate(part) for part in zip(*counted))
        docs = np.repeat(np.arange(len(texts)), sizes)
        lengths = np.array([len(text) for text in texts])
        # A posting's score but for the word's inverse document frequency.
        parts = times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[docs] / average))
        order = np.argsort(words)
        self.docs, self.parts = docs[order], parts[order]
        self.words, self.starts = np.unique(words[order], return_index=True)
        self.ends = np.r_[self.starts[1:], len(words)].astype(np.int64)

    def places(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in the index, -1 if no document has it."""
        places = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[places] == words, places, -1) if len(self.words) else np.full(len(words), -1)

    def scores(self, places: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """Every document's score for words at ``places``, sorted by ``idf``.

        Each document adds up its words in this order, so equal texts have equal scores in all shards.
        """
        scores = np.zeros(len(self.doc_ids))
        rare = np.searchsorted(idf, RARE_IDF)
        starts, ends = self.starts[places], self.ends[places]
        for start, end, weight in zip(starts[:rare].tolist(), ends[:rare].tolist(), idf[:rare].tolist()):
            np.add.at(scores, self.docs[start:end], weight * self.parts[start:end])
        sizes = (ends - starts)[rare:]
        postings = np.arange(sizes.sum()) + np.repeat(starts[rare:] - np.cumsum(sizes) + sizes, sizes)
        np.add.at(scores, self.docs[postings], np.repeat(idf[rare:], sizes) * self.parts[postings])
        return scores


def _shards(batches: Iterator[pa.RecordBatch], average: float) -> Iterator[ShardIndex]:
    doc_ids, texts, size = [], [], 0
    for doc_id, codes in _text_codes(batches):
        doc_ids.append(doc_id)
        texts.append(codes)
        size += len(codes)
        if size >= SHARD_WORDS:
            yield ShardIndex(doc_ids, texts, average)
            doc_ids, texts, size = [], [], 0
    if doc_ids:
        yield ShardIndex(doc_ids, texts, average)


def _best(scores: np.ndarray, doc_ids: np.ndarray, k: int, least: float) -> np.ndarray:
    """Places of the ``k`` best scores above 0 that reach ``least`` (ties: smaller id first)."""
    found = np.flatnonzero((scores >= least) & (scores > 0))
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.lexsort((doc_ids[found], -scores[found]))[:k]]


def top_documents(queries: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query: ``query_id, doc_id, score, rank``.

    ``queries`` has ``query_id`` and ``text``, ``documents`` ``doc_id`` and
    ``text``; whole texts count, and each distinct word of a query once. Rows
    without an id are left out. Equal scores rank by ``doc_id``. A query that
    shares no word with any document, as an empty one, has no rows.
    """
    spark = documents.sparkSession
    lower = F.lower("text").cast("binary").alias("text")
    texts = spread(documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), lower))
    statistics = saved(_word_statistics(texts), "word-statistics")
    totals = statistics.where("word is null").first()
    count, average = (totals["texts"], max(totals["length"] / totals["texts"], 1e-9)) if totals else (0, 1.0)
    idf = F.log1p((count - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    asked = queries.where("query_id is not null").dropDuplicates(["query_id"]).select(F.col("query_id").cast("long"), lower)
    folder = new_run_folder(spark, "queries")
    (_query_words(asked).join(statistics, "word").groupBy("query_id")
     .agg(F.sort_array(F.collect_list(F.struct(idf.alias("idf"), "word"))).alias("words"))
     .select("query_id", "words.word", "words.idf").write.parquet(folder))
    root = arrow_uri(qualified_path(spark, folder))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.dataset as ds

        filesystem, base = open_folder(root)
        written = ds.dataset(base, filesystem=filesystem, format="parquet")
        best: dict[int, np.ndarray] = {}
        for shard in _shards(batches, average):
            for block in written.to_batches(batch_size=QUERY_BLOCK, batch_readahead=1, fragment_readahead=1, use_threads=False):
                words, weights = block.column("word"), block.column("idf").flatten().to_numpy()
                places = shard.places(words.flatten().to_numpy())
                ends = np.cumsum(np.r_[0, words.value_lengths().to_numpy()])
                found = []
                for query_id, start, end in zip(block.column("query_id").to_pylist(), ends, ends[1:]):
                    known = places[start:end] >= 0
                    scores = shard.scores(places[start:end][known], weights[start:end][known])
                    seen = best.get(query_id, np.zeros(0))
                    at = _best(scores, shard.doc_ids, k, seen[0] if len(seen) == k else 0.0)
                    best[query_id] = np.sort(np.r_[seen, scores[at]])[-k:]
                    found.append((np.full(len(at), query_id, np.int64), shard.doc_ids[at], scores[at]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], ["query_id", "doc_id", "score"])

    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return texts.mapInArrow(search, RESULT).withColumn("rank", rank).where(F.col("rank") <= k)
