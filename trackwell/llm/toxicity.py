"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, a document the
mean of its words, and a linear softmax over that mean gives the score. All
vectors and the softmax are trained together on labelled documents. Misspelt
or unseen forms of an abusive word share most n-grams with the known one.

Since the softmax is linear, a trained model reduces each word to one number,
its share of the score's logit. Workers keep these numbers for words met before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
DIMENSIONS = 8
GRAM_SIZES = (3, 4, 5, 6)

SAMPLE_PER_CLASS = 4_000
"""Labelled documents of each class that training uses at most, picked by a hash of their id."""

SAMPLE_TEXT_CHARS = 20_000
"""Longer texts are scored but not used for training, which bounds the driver's memory."""

EPOCHS = 6
BATCH = 32
LEARNING_RATE = 0.1
INITIAL_SPREAD = 0.02
GRAM_MIN_TEXTS = 5
MEAN_SCALE = 100.0
"""Multiplies document means: a few abusive words among hundreds move a mean only slightly."""

WORD_CACHE_SIZE = 400_000

_WORD = re.compile(r"[^\W_]+(?:['’*@$!.\-][^\W_]+)*")


def words_of(text: str | None) -> list[str]:
    """Lower-case words; signs inside a word, as in ``l.o.s.e.r``, stay in it."""
    return _WORD.findall((text or "").lower())


def gram_buckets(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams of all ``words``, and the place of the word each belongs to.

    A word is framed by ``<`` and ``>``; the framed whole word counts as one more n-gram.
    """
    framed = [f"<{word}>" for word in words]
    letters = np.frombuffer("".join(framed).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, framed), np.int64, len(framed))
    owner = np.repeat(np.arange(len(framed)), sizes)
    buckets, owners = [], []
    rolling = np.zeros(len(letters), np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        stop = len(letters) - size + 1
        if stop <= 0:
            break
        rolling = rolling[:stop] * np.uint64(0x100000001B3) + letters[size - 1:]
        if size in GRAM_SIZES:
            inside = owner[:stop] == owner[size - 1:]
            buckets.append(_bucket(rolling[inside] + np.uint64(size)))
            owners.append(owner[:stop][inside])
    powers = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mixed = (letters + np.uint64(1)) * (powers.astype(np.uint64) * np.uint64(2) + np.uint64(1)) ** np.uint64(5)
    whole = np.add.reduceat(mixed, np.cumsum(sizes) - sizes) if len(framed) else mixed
    buckets.append(_bucket(whole))
    owners.append(np.arange(len(framed)))
    return np.concatenate(buckets), np.concatenate(owners)


def _grams_by_word(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All buckets, word after word, and how many each word has."""
    grams, sizes = [], []
    for at in range(0, len(words), 50_000):
        some = words[at:at + 50_000]
        buckets, owners = gram_buckets(some)
        grams.append(buckets[np.argsort(owners, kind="stable")].astype(np.int32))
        sizes.append(np.bincount(owners, minlength=len(some)))
    return np.concatenate(grams), np.concatenate(sizes)


def _shared_grams(grams: np.ndarray, sizes: np.ndarray, coded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keep n-grams that several texts have, which can't stand for a single text; also their number per word."""
    starts, texts = np.cumsum(sizes) - sizes, np.zeros(BUCKETS, np.int32)
    for words in coded:
        words = np.unique(words)
        texts[np.unique(grams[_runs(starts[words], sizes[words])])] += 1
    shared = texts[grams] >= GRAM_MIN_TEXTS
    return grams[shared], np.add.reduceat(shared, starts, dtype=np.int64)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, run after run."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % BUCKETS


@dataclass
class ToxicityModel:
    """``gram_logits``: each n-gram's share of the toxic class's logit."""

    gram_logits: np.ndarray
    bias: float
    cache: dict[str, float] = field(default_factory=dict, repr=False)

    def word_logits(self, words: Sequence[str]) -> np.ndarray:
        buckets, owners = gram_buckets(words)
        sums = np.bincount(owners, self.gram_logits[buckets], len(words))
        return sums / np.maximum(np.bincount(owners, minlength=len(words)), 1)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of the toxic class; a text without words gets the bias's."""
        split = [words_of(text) for text in texts]
        new = list({word for words in split for word in words if word not in self.cache})
        if len(self.cache) + len(new) > WORD_CACHE_SIZE:
            self.cache.clear()
            new = list({word for words in split for word in words})
        for at in range(0, len(new), 20_000):
            some = new[at:at + 20_000]
            self.cache.update(zip(some, self.word_logits(some).tolist()))
        means = np.array([sum(map(self.cache.__getitem__, words)) / max(len(words), 1) for words in split])
        return 1 / (1 + np.exp(-np.clip(means + self.bias, -30, 30)))


def train(texts: Sequence[str | None], labels: Sequence[int], seed: int = 7) -> ToxicityModel:
    """Train the n-gram vectors and the softmax jointly by gradient descent (Adagrad).

    With one class only, or no rows at all, every text gets that class's share as its score.
    """
    target = np.asarray(labels, np.float64)
    share = float(np.clip(target.mean() if len(target) else 0.0, 1e-3, 1 - 1e-3))
    if len(np.unique(target)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    documents = [words_of(text) for text in texts]
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(w for words in documents for w in words))}
    coded = [np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)) for words in documents]
    grams, sizes = _grams_by_word(list(vocabulary))
    grams, kept = _shared_grams(grams, sizes, coded)
    starts = np.cumsum(kept) - kept
    del documents, vocabulary

    random = np.random.default_rng(seed)
    vectors = random.normal(0, INITIAL_SPREAD, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.array([1 - share, share])).astype(np.float32)
    slopes = [np.full(x.shape, 1e-4, np.float32) for x in (vectors, softmax, bias)]
    for _ in range(EPOCHS):
        order = random.permutation(len(coded))
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            lengths = np.array([len(coded[i]) for i in batch])
            tokens = np.concatenate([coded[i] for i in batch])
            known = kept[tokens] > 0
            if not known.any():
                continue
            words, place = np.unique(tokens[known], return_inverse=True)
            document = np.repeat(np.arange(len(batch)), lengths)[known]
            # How much each n-gram counts in each document's mean, merged where both repeat.
            pairs, times = np.unique(place * len(batch) + document, return_counts=True)
            word, document = pairs // len(batch), pairs % len(batch)
            weight = MEAN_SCALE * times / lengths[document] / sizes[words[word]]
            spread = kept[words]
            gram = grams[_runs(starts[words], spread)]
            word_sums = np.add.reduceat(vectors[gram], np.cumsum(spread) - spread, axis=0)
            hidden = _grouped(document, word_sums[word] * weight[:, None], len(batch))

            logits = hidden @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - np.eye(2)[target[batch].astype(int)]) / len(batch)
            back = error @ softmax.T
            word_back = _grouped(word, back[document] * weight[:, None], len(words))
            touched, inverse = np.unique(gram, return_inverse=True)
            gram_slope = _grouped(inverse, np.repeat(word_back, spread, axis=0), len(touched))
            for value, slope, past, rows in ((vectors, gram_slope, slopes[0], touched),
                                             (softmax, hidden.T @ error, slopes[1], slice(None)),
                                             (bias, error.sum(0), slopes[2], slice(None))):
                past[rows] += slope ** 2
                value[rows] -= LEARNING_RATE * slope / np.sqrt(past[rows])
    toxic = (softmax[:, 1] - softmax[:, 0]).astype(np.float64)
    vectors[slopes[0][:, 0] == np.float32(1e-4)] = 0  # n-grams that no training text has
    return ToxicityModel(MEAN_SCALE * (vectors.astype(np.float64) @ toxic), float(bias[1] - bias[0]))


def _grouped(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Sums of the rows of ``values`` per group."""
    return np.stack([np.bincount(group, values[:, i], groups) for i in range(values.shape[1])], 1)


def labelled_sample(documents: DataFrame, labels: DataFrame, usable: Column) -> pd.DataFrame:
    """At most ``SAMPLE_PER_CLASS`` labelled texts of each class, among rows where ``usable`` holds."""
    known = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    short = documents.where(F.length("text") <= SAMPLE_TEXT_CHARS).select("doc_id", "text")
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
              for label in (0, 1)]
    return short.join(F.broadcast(picked[0].union(picked[1])), "doc_id").toPandas().sort_values("doc_id")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training: one in five, by its id's checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents that aren't held out."""
    sample = labelled_sample(documents, labels, ~held_out())
    return train(sample["text"].tolist(), sample["toxic"].tolist())


def with_scores(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the toxicity score of every whole ``text``, from 0 to 1 and never null.

    The model has a fixed size. A column called ``name`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.gram_logits, model.bias))
    loaded: list[ToxicityModel] = []

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if not loaded:
            loaded.append(ToxicityModel(*shared.value))
        for texts in batches:
            yield pd.Series(loaded[0].scores(texts.tolist()), dtype="float64")

    return documents.withColumn(name, score("text"))
