"""Near-duplicate documents by consistent weighted sampling.

A text is the weighted set of its five-word shingles: how often each occurs,
times an inverse document frequency. Improved consistent weighted sampling
draws the same sample from two texts with a chance equal to their weighted
Jaccard similarity. Samples are banded into buckets; texts that share a
bucket are compared with the bucket's leaders on their whole weighted sets,
and verified links are joined into classes. Links between texts that never led
are found by a join on their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwell.llm.components import connected_components
from trackwell.llm.shingles import mixed, shingle_hashes
from trackwell.llm.tables import saved, text_key

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 16, 4
"""A pair at similarity 0.8 shares a bucket with a chance of 99.98 %."""

ROUNDING = 1e-6
"""How far sums of the same weights in another order may differ."""

HOT_TEXTS = 256
"""A shingle that more texts are joined on is dealt out in parts of about this many."""

DRAW_BITS = 18
"""An element's random numbers for each sample come from a table with this many bits of addresses."""

COUNTERS = 1 << 18
"""Document frequencies are counted in this many hashed counters, whatever the corpus holds.

A counter also gets a share of all other shingles, about the words of a text
divided by ``COUNTERS``: far below ``COMMON``, from where on it matters.
"""
COUNTER_RUN = 1 << 12
COMMON = 0.05
"""Shingles in a smaller share of documents have the full weight 1."""
LEAST_WEIGHT = 0.5
"""Weight of shingles that nearly all documents have. Two versions of a very common text still pass."""


def document_shares(documents: DataFrame) -> np.ndarray:
    """The share of all documents that has a shingle of each hashed counter."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, texts = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                counts[np.unique(_counter(shingle_hashes(text, SHINGLE_WORDS)))] += 1
        runs = [*counts.reshape(-1, COUNTER_RUN), np.array([texts])]
        yield pd.DataFrame({"run": range(len(runs)), "counts": runs})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for run, counts in zip(batch["run"], batch["counts"]):
                sums[run] = sums.get(run, 0) + np.asarray(counts)
        if sums:
            yield pd.DataFrame({"run": list(sums), "counts": list(sums.values())})

    schema = "run int, counts array<long>"
    rows = (documents.select("text").mapInPandas(count, schema).repartition("run").mapInPandas(add, schema)
            .toPandas().sort_values("run"))
    *runs, texts = rows["counts"] if len(rows) else [np.zeros(COUNTERS), np.zeros(1)]
    return np.concatenate(runs) / max(int(texts[0]), 1)


def document_weights(documents: DataFrame) -> np.ndarray:
    """The inverse-document-frequency weight of each hashed counter, from all documents."""
    share = np.maximum(document_shares(documents), COMMON)
    return np.maximum(np.log1p(1 / share) / np.log1p(1 / COMMON), LEAST_WEIGHT).astype(np.float64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def weighted_set(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, sorted, and their weights."""
    shingles, times = np.unique(shingle_hashes(text, SHINGLE_WORDS), return_counts=True)
    return shingles, times * weights[_counter(shingles)]


def weighted_jaccard(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; 0 for two empty sets."""
    _, at, to = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    common = np.minimum(one[1][at], other[1][to]).sum()
    return float(common / max(one[1].sum() + other[1].sum() - common, 1e-12))


class WeightedSampler:
    """Draws ``BANDS * ROWS`` consistent samples from a weighted set.

    For an element of weight w, with r and c from Gamma(2, 1) and b uniform,
    all fixed by the element: t = floor(ln w / r + b), ln y = r (t - b), and
    the element with the least ln c - ln y - r is drawn, together with t.
    """

    def __init__(self) -> None:
        random = np.random.default_rng(20)
        self.r = random.gamma(2, 1, 1 << DRAW_BITS)
        self.b = random.random(1 << DRAW_BITS)
        self.log_c = np.log(random.gamma(2, 1, 1 << DRAW_BITS))
        # At weight 1, which most shingles have, t is 0 and the rank depends on the draw alone.
        self.plain_rank = (self.log_c + self.r * self.b - self.r).astype(np.float32)
        self.factors = random.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        best = np.full(len(self.factors), np.inf, np.float32)
        drawn = np.zeros(len(self.factors), np.uint64)
        columns = np.arange(len(self.factors))
        plain = weights == 1
        for part in (np.flatnonzero(plain), np.flatnonzero(~plain)):
            for at in range(0, len(part), 1024):
                some = shingles[part[at:at + 1024]]
                draw = ((some[:, None] * self.factors) >> np.uint64(64 - DRAW_BITS)).view(np.int64)
                if plain[part[0]]:
                    t, rank = None, self.plain_rank.take(draw)
                else:
                    r, b = self.r.take(draw), self.b.take(draw)
                    t = np.floor(np.log(weights[part[at:at + 1024]])[:, None] / r + b)
                    rank = (self.log_c.take(draw) - r * (t - b) - r).astype(np.float32)
                first = rank.argmin(0)
                least = rank[first, columns]
                level = np.uint64(0) if t is None else t[first, columns].astype(np.int64).astype(np.uint64)
                sample = mixed(some[first] + np.uint64(0x9E3779B97F4A7C15) * level)
                drawn, best = np.where(least < best, sample, drawn), np.minimum(least, best)
        return drawn

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash per band; none for an empty set."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        rows = self.samples(shingles, weights).reshape(BANDS, ROWS)
        hashes = np.arange(BANDS, dtype=np.uint64)
        for at in range(ROWS):
            hashes = mixed(hashes + rows[:, at])
        return hashes.astype(np.int64)


def _text_buckets(documents: DataFrame, weights) -> DataFrame:
    """Every distinct text's key with each of its buckets."""

    @F.pandas_udf("array<long>")
    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = WeightedSampler()
        for texts in batches:
            yield pd.Series([sampler.buckets(*weighted_set(text, weights.value)) for text in texts])

    return (documents.select(text_key().alias("text"), buckets("text").alias("buckets")).dropDuplicates(["text"])
            .select("text", F.explode("buckets").alias("bucket")))


def _similar(pairs: DataFrame, texts: DataFrame, weights, min_similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole weighted sets are similar enough."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, leader = None, None
        for batch in batches:
            keep = []
            for text, other in zip(batch["text_a"], batch["text_b"]):
                if other != last:
                    last, leader = other, weighted_set(other, weights.value)
                keep.append(weighted_jaccard(weighted_set(text, weights.value), leader) >= min_similarity)
            yield batch.loc[keep, ["a1", "a2", "b1", "b2"]]

    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))
    key = lambda name: F.struct(F.col(f"{name}1").alias("a"), F.col(f"{name}2").alias("b")).alias(name)
    return (both.select(F.col("a.a").alias("a1"), F.col("a.b").alias("a2"), F.col("b.a").alias("b1"),
                        F.col("b.b").alias("b2"), "text_a", "text_b")
            .mapInPandas(verify, "a1 long, a2 long, b1 long, b2 long").select(key("a"), key("b")))


def _prefixes(texts: DataFrame, weights, min_similarity: float) -> DataFrame:
    """The rarest shingles of each text: ``text``, ``class``, ``shingle``, ``size`` and ``rest``.

    ``size`` is the weight of the whole set and ``rest`` that of the shingle
    and all more frequent ones. Two similar texts have more in common than the
    shingles left out here weigh, so the rarest shingle they share is in both
    prefixes.
    """
    shares = texts.sparkSession.sparkContext.broadcast(document_shares(texts))

    @F.pandas_udf("shingles array<long>, rests array<double>")
    def rarest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch:
                shingles, sizes = weighted_set(text, weights.value)
                order = np.lexsort((shingles, shares.value[_counter(shingles)]))
                rest = sizes[order][::-1].cumsum()[::-1]
                kept = rest >= min_similarity * rest[:1] - ROUNDING
                found.append((shingles[order][kept].astype(np.int64), rest[kept]))
            yield pd.DataFrame(found, columns=["shingles", "rests"])

    return (texts.select(F.col("key").alias("text"), "class", rarest("text").alias("prefix"))
            .select("text", "class", F.col("prefix.rests")[0].alias("size"),
                    F.explode(F.arrays_zip("prefix.shingles", "prefix.rests")).alias("at"))
            .select("text", "class", "size", F.col("at.shingles").alias("shingle"), F.col("at.rests").alias("rest")))


def _pairs_between_classes(texts: DataFrame, weights, min_similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of texts in different classes, with all that are similar enough among them."""
    prefixes = saved(_prefixes(texts, weights, min_similarity), "prefixes")
    shared = (prefixes.groupBy("shingle")
              .agg(F.ceil(F.count("*") / HOT_TEXTS).cast("int").alias("parts"),
                   F.min("class").alias("first"), F.max("class").alias("last"))
              .where("first != last").select("shingle", "parts"))
    rows = saved(prefixes.join(shared, "shingle"), "shared-prefixes")
    side = lambda name: [F.col(of).alias(f"{of}_{name}") for of in ("text", "class", "size", "rest")]
    one = rows.select("shingle", F.pmod(F.xxhash64("text"), "parts").cast("int").alias("part"), *side("a"))
    other = rows.select("shingle", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), *side("b"))
    # At the rarest shingle that two texts share, no more than the smaller rest can be common.
    needed = min_similarity / (1 + min_similarity) * (F.col("size_a") + F.col("size_b")) - ROUNDING
    return (one.join(other, ["shingle", "part"])
            .where((F.col("text_a") > F.col("text_b")) & (F.col("class_a") != F.col("class_b"))
                   & (F.least("rest_a", "rest_b") >= needed))
            .select(F.col("text_a").alias("a"), F.col("text_b").alias("b")).distinct())


def text_classes(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``node, component`` for each distinct text that is similar to another one.

    Every bucket has one leader: the text with the most company in all its
    buckets together. Among versions of one original that is the original, or
    what lies closest to it, so a class of many versions costs a few
    comparisons for each, not one for each pair. What is left are links
    between texts that don't lead their bucket and are in different classes.
    """
    spark = documents.sparkSession
    weights = spark.sparkContext.broadcast(document_weights(documents))
    placed = saved(_text_buckets(documents, weights), "text-buckets")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    placed = placed.join(shared, "bucket")
    company = placed.groupBy("text").agg(F.sum("texts").alias("company"))
    members = saved(placed.select("bucket", "text").join(company, "text"), "bucket-members")
    texts = saved(documents.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
                  .dropDuplicates(["key"]).join(company.select(F.col("text").alias("key")), "key", "left_semi"),
                  "bucket-texts")
    leaders = saved(members.groupBy("bucket").agg(F.max(F.struct("company", "text")).alias("first"))
                    .select("bucket", F.col("first.text").alias("leader")), "leaders")
    pairs = (members.join(leaders, "bucket").where("text != leader")
             .select(F.col("text").alias("a"), F.col("leader").alias("b")).distinct())
    classes = connected_components(_similar(pairs, texts, weights, min_similarity))

    others = members.join(leaders.withColumnRenamed("leader", "text"), ["bucket", "text"], "left_anti")
    others = saved(_with_class(others, classes, "text"), "never-led")
    mixed_buckets = (others.groupBy("bucket").agg(F.min("text_class").alias("first"), F.max("text_class").alias("last"))
                     .where("first != last").select("bucket"))
    open_texts = saved(texts.join(others.join(mixed_buckets, "bucket", "left_semi")
                                  .select(F.col("text").alias("key"), F.col("text_class").alias("class")).distinct(), "key"),
                       "open-texts")
    if open_texts.isEmpty():
        return classes
    pairs = saved(_pairs_between_classes(open_texts, weights, min_similarity), "pairs-between-classes")
    links = _similar(pairs, open_texts, weights, min_similarity)
    return connected_components(links.union(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _with_class(rows: DataFrame, classes: DataFrame, name: str) -> DataFrame:
    """Add the class of the text in column ``name``; a text without links is its own class."""
    known = classes.select(F.col("node").alias(name), F.col("component").alias("found"))
    return rows.join(known, name, "left").withColumn(f"{name}_class", F.coalesce("found", name)).drop("found")


def near_duplicate_classes(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id, class_id, text_key``: documents with equal or similar texts share a class.

    ``class_id`` is the smallest ``doc_id`` of the class. Texts are compared by
    weighted Jaccard similarity; fewer words than a shingle has make one
    shingle. Null and empty texts form one class. Repeated rows each get a
    row; documents with a null ``doc_id`` are kept and never name a class
    unless all its documents have none.
    """
    classes = text_classes(documents, min_similarity)
    keyed = _with_class(documents.select("doc_id", text_key().alias("text_key")), classes, "text_key")
    names = keyed.groupBy("text_key_class").agg(F.min("doc_id").alias("class_id"))
    return keyed.join(names, "text_key_class").select("doc_id", "class_id", "text_key")


def keep_one_of_each(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One document of every class, with all its columns: that with the smallest ``doc_id``.

    Rows that repeat that ``doc_id`` and text stay too. A document without an id stays only if its
    class has no other.
    """
    classes = near_duplicate_classes(documents, min_similarity)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = saved(classes.groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("text_key")).alias("own"))
                  .agg(F.min(rank).alias("first")).select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")),
                  "first-of-class")
    rows = documents.select(F.struct("*").alias("row"), text_key().alias("key"))
    matches = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    return rows.join(first, matches, "left_semi").select("row.*")
