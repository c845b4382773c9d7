"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackwell.llm import near_duplicates as N

SCHEMA = "doc_id long, text string, key string, class_id long"


def versions(seed: int = 3) -> list[tuple]:
    """Made-up texts: versions of some originals with a few words changed, and unrelated ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    rows = []
    for _ in range(25):
        original = [word() for _ in range(draw.choice([12, 60, 150]))]
        for _ in range(draw.choice([1, 2, 6])):
            text = original.copy()
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                text[draw.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rows += [rows[0], rows[0].upper(), "", None, "   ", "one", "one", "x " * 40_000]
    return [(i, text, "extra", 5) for i, text in enumerate(rows)]


def test_classes_join_all_similar_pairs_and_nothing_else(spark):
    rows = versions()
    found = {r.doc_id: r.class_id for r in N.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    weights = N.document_weights(spark.createDataFrame(rows, SCHEMA))
    sets = [N.weighted_set(text, weights) for _, text, *_ in rows]
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] or "") == (rows[j][1] or "") or N.weighted_jaccard(sets[i], sets[j]) >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    assert found == {i: root(i) for i in range(len(rows))}


def test_hundreds_of_drifting_versions_in_one_bucket_are_one_class(spark, monkeypatch):
    """Each version is similar to the one before and after it only, so every single link counts."""
    monkeypatch.setattr(N, "_text_buckets", lambda documents, weights: documents.select(
        N.text_key().alias("text")).distinct().withColumn("bucket", F.lit(0)))
    words = [f"w{i}" for i in range(8 * 400 + 104)]
    rows = [(i, " ".join(words[8 * i:8 * i + 104]), "", 0) for i in range(400)]
    rows += [(1000 + i, " ".join(f"{word}x" for word in text.split()), "", 0) for i, text, *_ in rows[:40]]
    found = {r.doc_id: r.class_id for r in N.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: 0 if i < 1000 else 1000 for i, *_ in rows}


@pytest.mark.parametrize("with_original", [True, False])
def test_compared_pairs_grow_with_the_versions_not_their_square(spark, monkeypatch, with_original):
    """Versions of one text that mostly aren't similar enough to each other still share buckets."""
    similar, compared = N._similar, []

    def counted(pairs, *rest):
        compared[-1] += pairs.count()
        return similar(pairs, *rest)

    monkeypatch.setattr(N, "_similar", counted)
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    original = [word() for _ in range(150)]
    for versions_ in (150, 600):
        rows = []
        for i in range(versions_):
            text = original.copy()
            for _ in range(0 if with_original and i == 0 else 3):
                text[draw.randrange(len(text))] = word()
            rows.append((i, " ".join(text), "", 0))
        compared.append(0)
        N.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA))
    assert compared[1] <= 8 * compared[0]


def test_one_of_each_class_stays_with_all_columns(spark):
    rows = versions()
    documents = spark.createDataFrame([*rows, (None, rows[1][1], "x", 1), (None, "alone without id", "x", 1)], SCHEMA)
    kept = N.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    classes = {r.class_id for r in N.near_duplicate_classes(documents).where("class_id is not null").collect()}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(classes)
    assert [r.text for r in kept.where("doc_id is null").collect()] == ["alone without id"]


def test_empty_table(spark):
    assert N.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_samples_agree_as_often_as_the_weighted_sets_are_similar():
    random_ = np.random.default_rng(1)
    sampler, agree, similarity = N.WeightedSampler(), [], []
    for _ in range(60):
        shingles = np.sort(random_.integers(1 << 62, size=300, dtype=np.uint64))
        one = (shingles[:250], random_.choice([0.5, 1.0, 2.0], 250))
        other = (shingles[30:], np.r_[one[1][30:], np.ones(50)])
        similarity.append(N.weighted_jaccard(one, other))
        agree.append((sampler.samples(*one) == sampler.samples(*other)).mean())
    assert np.mean(agree) == pytest.approx(np.mean(similarity), abs=0.02)
