"""Spelling variants: words one letter apart, each led to its most frequent spelling.

Two words that differ by one inserted, deleted or replaced letter have nearly
the same letter counts: one letter group may hold one more (a surplus), one may
hold one less (a deficit). The vocabulary is arranged as a trie over the counts
of successive letter groups, and a depth-first search spends that budget of one
surplus and one deficit on its way down. The words below the nodes it reaches
are compared letter by letter.

The upper levels of the trie deal the words to shards: every word visits the
shards that its budget can reach, with what is left of it. A shard that holds
too many rows is cut again some levels further down.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwell.llm.tables import saved

# Common letters come first, since they part words best. Letters whose code points are equal modulo 32 share a group.
LETTER_ORDER = "etaoinsrhldcumfpgwybvkxjqz"
LETTER_GROUPS = 32
LEVELS_PER_CUT = 2
SHARD_ROWS = 1_000_000
BLOCK_PAIRS = 1 << 17
FEW_PAIRS = 64
MAX_COUNT = (1 << 21) - 1

# What a search may still spend, and where a difference of -1, 0 or 1 in one letter group leads.
EVEN, DEFICIT_DUE, SPENT, SURPLUS_DUE = range(4)
NEXT = np.array([[-1, EVEN, DEFICIT_DUE], [SPENT, DEFICIT_DUE, -1], [-1, SPENT, -1], [-1, SURPLUS_DUE, SPENT]])
_CODES = [ord(letter) % LETTER_GROUPS for letter in LETTER_ORDER]
GROUP_OF = np.argsort(_CODES + [code for code in range(LETTER_GROUPS) if code not in _CODES])


def words_of(documents: DataFrame, min_length: int) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters with at least ``min_length`` letters; only A-Z are lower-cased.

    Null and empty texts have no words.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                      shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Near words, form and root of every distinct ``word`` of ``occurrences``; other columns are ignored.

    Words count if they have at least ``min_length`` letters and occur at least ``min_count`` times (``n``).
    ``n_near`` is the number of words one edit away. ``form`` is the most frequent of them (of equals the first in
    code-point order) if it occurs at least ``ratio`` times as often, else null. ``root`` is reached by following
    forms to the last one. Null words are left out; no words give no rows.
    """
    words = (occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_count))
    found = trie_shards(words, shard_rows).groupBy("path").applyInArrow(
        near_words, "word string, n long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    judged = (found.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
              .withColumn("leads", F.coalesce(-F.col("best.n") >= ratio * F.col("n"), F.lit(False))))
    judged = saved(judged.select("word", "n", "n_near", F.when(F.col("leads"), F.col("best.near")).alias("form"),
                                 F.when(F.col("leads"), -F.col("best.n")).alias("form_n")), "spelling-forms")
    roots = last_forms(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def last_forms(steps: DataFrame) -> DataFrame:
    """Follow ``word -> root`` steps to their end. Every round doubles the length of the steps."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = saved(steps.join(onward, "root", "left")
                      .select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")),
                      "spelling-roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def trie_shards(words: DataFrame, shard_rows: int) -> DataFrame:
    """``path, depth, state, word, n``: every word in its own shard (``EVEN``) and in those that its budget reaches."""
    lengths = F.length("word")
    waiting = words.select(
        "word", "n", F.lit(0).alias("depth"),
        F.explode(F.array(F.struct(lengths.cast("string").alias("path"), F.lit(EVEN).alias("state")),
                          F.struct((lengths + 1).cast("string").alias("path"), F.lit(SURPLUS_DUE).alias("state")))).alias("at")
    ).select("at.path", "depth", "at.state", "word", "n")
    ready = []
    for _ in range(0, LETTER_GROUPS, LEVELS_PER_CUT):
        steps = waiting.mapInPandas(_descend, f"{_SHARD_COLUMNS}, step long")
        waiting = saved(steps.withColumn("path", F.concat_ws("/", "path", "step")).drop("step"), "spelling-shards")
        large = waiting.groupBy("path").count().where(F.col("count") > shard_rows).select("path")
        if large.isEmpty():
            break
        large = F.broadcast(saved(large, "large-spelling-shards"))  # at most one for every shard_rows rows
        ready.append(waiting.join(large, "path", "left_anti"))
        waiting = waiting.join(large, "path", "left_semi")
    return reduce(DataFrame.unionByName, ready, waiting)


_SHARD_COLUMNS = "path string, depth int, state int, word string, n long"


def group_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    rows = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return np.bincount(rows * LETTER_GROUPS + GROUP_OF[letters % LETTER_GROUPS],
                       minlength=len(words) * LETTER_GROUPS).reshape(-1, LETTER_GROUPS)


def _descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lead every row some levels down the trie, once for each way to spend its budget there."""
    for rows in batches:
        if rows.empty:
            continue
        counts = group_counts(rows.word.tolist())
        depth = int(rows.depth.iloc[0])
        row, state, step = np.arange(len(rows)), rows.state.to_numpy(), np.zeros(len(rows), np.int64)
        for level in range(depth, min(depth + LEVELS_PER_CUT, LETTER_GROUPS)):
            ways = []
            for change in (-1, 0, 1):
                after, count = NEXT[state, change + 1], counts[row, level] + change
                able = (after >= 0) & (count >= 0)
                ways.append((row[able], after[able], (step[able] << 21) | np.minimum(count[able], MAX_COUNT)))
            row, state, step = (np.concatenate(part) for part in zip(*ways))
        yield rows.iloc[row].assign(depth=min(depth + LEVELS_PER_CUT, LETTER_GROUPS), state=state, step=step)


def near_words(shard: pa.Table) -> pa.Table:
    """Each home word of a shard with its ``n``, and both directions of every pair of a visitor and a home word one edit apart."""
    words, n, state = (shard[name].to_numpy() for name in ("word", "n", "state"))
    home = np.flatnonzero(state == EVEN)
    visitors, others = [home[:0]], [home[:0]]
    if len(home):
        size = len(words[home[0]])
        letters = np.array(words, f"U{size}").view(np.uint32).reshape(-1, size)
        counts = group_counts(words.tolist())[:, shard["depth"][0].as_py():]
        for visitor, other in _meetings(CountTrie(np.c_[state, counts], np.arange(len(words))), CountTrie(counts[home], home)):
            near = _one_edit_apart(letters[visitor], letters[other])
            visitors.append(visitor[near])
            others.append(other[near])
    one, two = np.concatenate(visitors), np.concatenate(others)
    return pa.table({"word": pa.array(words[np.r_[home, one, two]], pa.string()), "n": n[np.r_[home, one, two]],
                     "near": pa.array(np.r_[np.full(len(home), None), words[np.r_[two, one]]], pa.string()),
                     "near_n": n[np.r_[home, two, one]]})


class CountTrie:
    """A trie over rows of counts, kept as sorted arrays: the rows and children of a node are neighbours.

    Levels are built when a search first reaches them.
    """

    def __init__(self, counts: np.ndarray, rows: np.ndarray):
        order = np.lexsort(counts.T[::-1]) if counts.shape[1] else np.arange(len(counts))
        self.counts, self.rows = np.ascontiguousarray(counts[order].T, np.int64), rows[order]
        self.base = int(counts.max(initial=0)) + 3
        self.members, self.count, self.key, self.children = [np.array([0, len(rows)])], [], [], []
        self.fresh = np.arange(len(rows)) == 0

    def grow(self, levels: int) -> None:
        """Build the levels up to ``levels``."""
        for column in self.counts[len(self.count):levels]:
            self.fresh[1:] |= column[1:] != column[:-1]
            above, starts = self.members[-1], np.flatnonzero(self.fresh)
            self.members.append(np.append(starts, len(self.rows)))
            self.children.append(np.searchsorted(self.members[-1], above))
            self.count.append(column[starts])
            self.key.append(np.repeat(np.arange(len(above) - 1), np.diff(self.children[-1])) * self.base + self.count[-1])

    def child(self, level: int, node: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The child of each node that has the given count, or -1."""
        wanted = node * self.base + count
        at = np.minimum(np.searchsorted(self.key[level], wanted), len(self.key[level]) - 1)
        return np.where((self.key[level][at] == wanted) & (count >= 0) & (count < self.base), at, -1)


def _members(bounds: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions between the bounds of each node, and for each the index of its node in ``nodes``."""
    sizes = bounds[nodes + 1] - bounds[nodes]
    owner = np.repeat(np.arange(len(nodes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[nodes][owner]


def _meetings(visitors: CountTrie, home: CountTrie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of both tries whose counts differ by no more than the visitor's budget, and few others.

    The first level of ``visitors`` is the state of the budget. Both tries are descended together, depth first, in
    blocks of node pairs, so that memory stays bounded. Nodes with few words to compare are not descended further.
    """
    visitors.grow(1)
    depth, kinds = len(home.counts), np.arange(len(visitors.count[0]))
    todo = [(0, kinds, np.zeros_like(kinds), visitors.count[0])]
    while todo:
        level, one, two, state = todo.pop()
        if len(one) > BLOCK_PAIRS:
            todo += [(level, one[part], two[part], state[part]) for part in np.array_split(np.arange(len(one)), 2)]
            continue
        own, other = visitors.members[level + 1], home.members[level]
        last = (own[one + 1] - own[one]) * (other[two + 1] - other[two]) <= FEW_PAIRS
        if level == depth:
            last = (state == EVEN) | (state == SPENT)
        yield from _members_of_both(visitors, home, level, one[last], two[last], state[last])
        if level < depth and not last.all():
            visitors.grow(level + 2)
            home.grow(level + 1)
            one, two, state = one[~last], two[~last], state[~last]
            owner, child = _members(visitors.children[level + 1], one)
            count, found = visitors.count[level + 1][child], []
            for change in (-1, 0, 1):
                after = NEXT[state[owner], change + 1]
                able = np.flatnonzero(after >= 0)
                match = home.child(level, two[owner[able]], count[able] + change)
                able, match = able[match >= 0], match[match >= 0]
                found.append((child[able], match, after[able]))
            todo.append((level + 1, *(np.concatenate(part) for part in zip(*found))))


def _members_of_both(visitors: CountTrie, home: CountTrie, level: int, one: np.ndarray, two: np.ndarray,
                     state: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row pairs below pairs of nodes, in blocks. With an untouched budget both nodes are the same: each pair comes once."""
    owner, row = _members(visitors.members[level + 1], one)
    node, row, even = two[owner], visitors.rows[row], state[owner] == EVEN
    total = np.cumsum(home.members[level][node + 1] - home.members[level][node])
    cuts = np.searchsorted(total, np.arange(BLOCK_PAIRS, total[-1], BLOCK_PAIRS)) if len(total) else []
    for part in np.split(np.arange(len(node)), cuts):
        owner, other = _members(home.members[level], node[part])
        visitor, other = row[part][owner], home.rows[other]
        once = ~even[part][owner] | (visitor < other)
        yield visitor[once], other[once]


def _one_edit_apart(visitor: np.ndarray, home: np.ndarray) -> np.ndarray:
    """Whether words differ by one replaced letter, or the home word by one more; shorter words end in a zero."""
    size = home.shape[1] - 1
    differs = visitor != home
    later = visitor[:, :size] != home[:, 1:]
    same_start = np.where(differs.any(axis=1), differs.argmax(axis=1), size)
    same_end = np.where(later.any(axis=1), size - later[:, ::-1].argmax(axis=1), 0)
    return np.where(visitor[:, -1] > 0, differs.sum(axis=1) == 1, same_end <= same_start)
