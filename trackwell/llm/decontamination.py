"""Finding benchmark questions in a corpus, also with other numbers, names and units.

Texts are read as templates: numbers, names and units become typed
placeholders. Windows of neighbouring template words are hash-joined with
those of the benchmark. A capitalised word that opens a sentence may be a name
or not, so its windows are read both ways. A document holds an item if windows
in common cover most of the item's words. Windows count only if they fill the
placeholders consistently: one value of the item always meets the same value of
the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwell.llm.shingles import WORD_CACHE_SIZE, stable_hash, window_hashes
from trackwell.llm.tables import saved, text_key

WINDOW = 5
MIN_SHARE = 0.8
MIN_LITERALS = 2
"""Words besides placeholders that a window needs; others would match any list of names."""

FILTER_BITS = 22
"""Size of the fixed table that tells map tasks which windows may belong to the benchmark."""

UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    kilometer kilometers kilometre kilometres mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces pound
    pounds ton tons ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour
    hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur percent mph kmh
    degree degrees watt watts kw volt volts joule joules""".split())

LITERAL, NUMBER, NAME, UNIT = range(4)
_CODES = np.array([0, *(stable_hash(f"<{kind}>") for kind in ("number", "name", "unit"))], np.uint64)
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
_EDGES = re.compile(r"^[^\w$€£+-]+|[^\w%]+$")
_SENTENCE_END = re.compile(r"[.!?:]\W*$")

# What is known of a word, kept in the lowest bits of its hash.
IS_NUMBER, IS_UNIT, IS_CAPITAL, ENDS_SENTENCE = 1, 2, 4, 8


class TemplateWords(dict):
    """The hash of each word, with bits for a number, a unit, a capitalised word and the end of a sentence."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        letters = word.isalpha()
        core = word if letters else _EDGES.sub("", word)
        lower = core.lower()
        bits = (IS_UNIT if lower in UNITS else 0) | (IS_CAPITAL if core[:1].isupper() and core[1:].islower() else 0)
        if not letters:
            bits |= (IS_NUMBER if _NUMBER.fullmatch(core) else 0) | (ENDS_SENTENCE if _SENTENCE_END.search(word) else 0)
        self[word] = found = stable_hash(lower) & ~15 | bits
        return found


def template(text: str | None, known: TemplateWords) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text, their hashes, their kinds, and which of the literal ones may be names that open a sentence."""
    words = (text or "").split()
    found = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    bits = found.astype(np.uint8)
    number, unit, capital = (bits & bit > 0 for bit in (IS_NUMBER, IS_UNIT, IS_CAPITAL))
    unit[:1] = False
    unit[1:] &= number[:-1]
    opens = np.ones(len(words), bool)
    opens[1:] = bits[:-1] & ENDS_SENTENCE > 0
    kinds = np.select([number, unit, capital & ~opens], [NUMBER, UNIT, NAME], LITERAL)
    return words, found & ~np.uint64(15), kinds, capital & (kinds == LITERAL)


def template_windows(texts: DataFrame, keys: dict[str, str], keep: np.ndarray | None = None) -> DataFrame:
    """Template windows of every whole text: key columns, ``window``, ``place`` and ``slots``.

    ``keep`` has a bit for each value of the windows' lowest bits; windows without it are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(keep)
    names = list(keys)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, keep = TemplateWords(), shared.value
        for batch in batches:
            found: list[tuple] = []
            for *key, text in batch.itertuples(index=False, name=None):
                words, literal, kinds, opening = template(text, known)
                if len(words) < WINDOW:
                    continue
                wanted = np.ones(len(words) - WINDOW + 1, bool)
                for _ in range(2):
                    hashes = window_hashes(np.where(kinds == LITERAL, literal, _CODES[kinds]), WINDOW)
                    wanted &= np.convolve(kinds == LITERAL, np.ones(WINDOW, int), "valid") >= MIN_LITERALS
                    if keep is not None:
                        wanted &= keep[hashes & np.uint64(len(keep) - 1)]
                    for at in np.flatnonzero(wanted).tolist():
                        slots = [_EDGES.sub("", words[i]).lower() for i in range(at, at + WINDOW) if kinds[i] != LITERAL]
                        found.append((*key, hashes[at].astype(np.int64), at, slots))
                    # The other reading differs only in windows with a word that opens a sentence.
                    kinds = np.where(opening, NAME, kinds)
                    wanted = np.convolve(opening, np.ones(WINDOW, int), "valid") > 0
                    if not wanted.any():
                        break
            table = pd.DataFrame(found, columns=[*names, "window", "place", "slots"])
            yield table.astype({name: "Int64" for name in names})

    columns = ", ".join(f"{name} long" for name in names)
    return (texts.select(*[F.expr(of).cast("long").alias(name) for name, of in keys.items()], "text")
            .mapInPandas(windows, f"{columns}, window long, place int, slots array<string>"))


def _words_in(places: Column) -> Column:
    """The places of all words in the windows at ``places``."""
    return F.array_distinct(F.flatten(F.transform(places, lambda place: F.sequence(place, place + WINDOW - 1))))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, share`` and the document's text key.

    ``share`` is the part of the item's words that lie in windows which the
    document has too, with consistent placeholders. Where a value of the item
    meets several of the document, the words around it don't count. Items of fewer words than a window can't be
    found; null or empty texts hold nothing and are in nothing. Items with a
    null ``item_id`` are left out; of different items with one id, each is
    searched for and the largest share counts. Rows equal in ``doc_id`` and ``text``
    count once.
    """
    items = saved(template_windows(benchmark.where("item_id is not null").dropDuplicates(["item_id", "text"]),
                                   {"item_id": "item_id", "item_text": "xxhash64(text)"}), "benchmark-windows")
    low = F.col("window").bitwiseAND((1 << FILTER_BITS) - 1)
    keep = np.zeros(1 << FILTER_BITS, bool)
    # At most one row for each bit of the filter.
    keep[items.select(low.alias("low")).distinct().toPandas()["low"].to_numpy(np.int64)] = True

    sizes = items.groupBy("item_id", "item_text").agg(F.size(_words_in(F.collect_set("place"))).alias("words"))
    questions = items.select("item_id", "item_text", "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    found = template_windows(documents, {"doc_id": "doc_id", "text_a": "xxhash64(coalesce(text, ''))",
                                         "text_b": "xxhash64(1, coalesce(text, ''))"}, keep)
    document = ["doc_id", "text_a", "text_b", "item_id", "item_text"]
    # Windows of one copy of an item lie at one distance from the item's own places.
    copies = (found.join(questions, "window")
              .groupBy(*document, (F.col("place") - F.col("item_place")).alias("distance"))
              .agg(F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs"),
                   F.collect_set(F.struct("item_place", "item_slots")).alias("windows")))
    values = F.col("pairs.item_slots")
    torn = F.filter(F.array_distinct(values), lambda value: F.size(F.filter(values, lambda other: other == value)) > 1)
    whole = F.filter("windows", lambda window: ~F.arrays_overlap(window["item_slots"], F.col("torn")))
    places = copies.withColumn("torn", torn).select(
        *document, F.col("windows.item_place").alias("all"), whole["item_place"].alias("whole"))
    aligned = F.array_except(_words_in(F.col("whole")), _words_in(F.array_except("all", "whole")))
    return (places.select(*document, F.explode(aligned).alias("word")).groupBy(*document)
            .agg(F.count_distinct("word").alias("aligned"))
            .join(sizes, ["item_id", "item_text"]).withColumn("share", F.col("aligned") / F.col("words"))
            .where(F.col("share") >= min_share)
            .groupBy("doc_id", "text_a", "text_b", "item_id").agg(F.max("share").alias("share"))
            .select("doc_id", "item_id", "share", F.struct(F.col("text_a").alias("a"), F.col("text_b").alias("b")).alias("text_key")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """All documents, with all their columns, that hold no benchmark item."""
    held = saved(benchmark_matches(documents, benchmark, min_share).select("doc_id", "text_key").distinct(), "contaminated")
    held = held.select(F.col("doc_id").alias("_held_id"), F.col("text_key").alias("_held_key"))
    rows = documents.select(F.struct("*").alias("row"))
    return (rows.join(held, F.col("row.doc_id").eqNullSafe(F.col("_held_id"))
                      & (text_key("row.text") == F.col("_held_key")), "left_anti").select("row.*"))
