"""Spelling variants on small made-up vocabularies against comparing all pairs of words."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from trackwell.llm.spelling import spelling_variants, words_of


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str], min_length: int, min_count: int, ratio: int) -> list[tuple]:
    counts = {word: n for word, n in Counter(words).items() if len(word) >= min_length and n >= min_count}
    forms, near = {}, {}
    for word in counts:
        near[word] = sorted((other for other in counts if one_edit_apart(word, other)), key=lambda w: (-counts[w], w))
        best = near[word][0] if near[word] else None
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])))
    return sorted(rows)


def made_up_words() -> list[str]:
    draw = np.random.default_rng(3)
    letters = list("aeinrst") + ["é", "ü"]
    words = []
    for _ in range(60):
        word = "".join(draw.choice(letters, draw.integers(3, 9)))
        words += [word] * int(draw.integers(1, 300))
        for _ in range(12):
            at, letter = draw.integers(len(word)), str(draw.choice(letters))
            variant = [word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:],
                       word[::-1]][draw.integers(4)]
            words += [variant] * int(draw.integers(1, 30))
    return words + ["zzzz"] * 2 + ["once"] + ["x" * 3000] * 2 + ["x" * 3001] * 40


@pytest.mark.parametrize("shard_rows", [1_000_000, 200])
def test_same_groups_as_comparing_all_pairs(spark, shard_rows):
    words = made_up_words()
    rows = spark.createDataFrame([(word, "own") for word in words] + [(None, "own")], "word string, n string")
    found = spelling_variants(rows, min_length=4, ratio=5, shard_rows=shard_rows)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[0]) == expected(words, 4, 2, 5)


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_are_whole_runs_of_latin_letters(spark):
    rows = spark.createDataFrame([(1, "Émile's LETTERbox, 3letters; short"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(row) for row in words_of(rows, 5).collect()] == [
        (1, "Émile"), (1, "letterbox"), (1, "letters"), (1, "short")]
