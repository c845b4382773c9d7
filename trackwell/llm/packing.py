"""Packing documents into training sequences by bin completion.

Only the lengths of pieces decide how they pack, and there are no more
lengths than a sequence has tokens. So the search runs over a table of counts
per length: it fixes *fillings* (which lengths share a sequence) and how often
each is used. The pieces themselves are then dealt out to the fillings in
parallel, by their number among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwell.llm.numbering import number_rows, with_blocks
from trackwell.llm.tokens import text_encoder
from trackwell.session import new_run_folder

SEARCH_NODES = 20_000
"""Branches that the search may open after the first best-fit solution."""

FILLINGS_PER_NODE = 12
"""Least wasteful undominated fillings that a branch tries."""

Filling = tuple[tuple[int, int], ...]
"""(length, copies) pairs that share one sequence."""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Token pieces of every whole text: one, or full ones after a first remainder."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].array, encoder.documents(batch["text"])):
                ids = memoryview(ids)
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, PIECES)


def undominated_fillings(room: int, lengths: list[int], counts: dict[int, int]) -> list[Filling]:
    """Ways to fill ``room`` to which no further piece can be added, least waste first.

    A filling is dominated, and left out, if another one has a piece at least
    as long in place of each of its pieces.
    """
    found: list[tuple[int, Filling]] = []

    def extend(room: int, upto: int, chosen: Filling) -> None:
        fits = bisect_right(lengths, room, 0, upto)
        if not fits or len(found) >= 8 * FILLINGS_PER_NODE:
            found.append((room, chosen))
            return
        for at in range(fits - 1, max(-1, fits - 5), -1):
            length = lengths[at]
            most = min(room // length, counts[length])
            for copies in {most, 1} if len(chosen) < 3 else {most}:
                extend(room - copies * length, at, (*chosen, (length, copies)))

    extend(room, len(lengths), ())
    kept: list[tuple[int, list[int], Filling]] = []
    for waste, filling in sorted(set(found)):
        pieces = [length for length, copies in filling for _ in range(copies)]
        if not any(len(pieces) <= len(other) and all(a <= b for a, b in zip(pieces, other))
                   for _, other, _ in kept):
            kept.append((waste, pieces, filling))
        if len(kept) == FILLINGS_PER_NODE:
            break
    return [filling for _, _, filling in kept]


def complete_bins(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, for ``counts`` pieces per length.

    The first descent always takes the least wasteful filling around the
    longest piece left; it is the first incumbent. Other fillings are then
    tried depth first. A branch is cut when the sequences used so far and the
    least number that the remaining tokens need can't beat the incumbent.
    """
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    best: list[tuple[Filling, int]] = []
    best_bins, nodes = float("inf"), 0
    # A branch: pieces left, tokens left, sequences used, and the fillings so far as a linked list.
    stack: list[tuple[dict[int, int], int, int, tuple | None]] = [(dict(counts), total, 0, None)]
    while stack and best_bins > least and (best_bins == float("inf") or nodes < SEARCH_NODES):
        left, tokens, bins, path = stack.pop()
        nodes += 1
        if bins + -(-tokens // capacity) >= best_bins:
            continue
        if not left:
            best, best_bins = [], bins
            while path:
                path, step = path
                best.append(step)
            continue
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        lengths = sorted(length for length, n in rest.items() if n)
        for filling in reversed(undominated_fillings(capacity - longest, lengths, rest)):
            whole = dict(filling)
            whole[longest] = whole.get(longest, 0) + 1
            times = min(left[length] // copies for length, copies in whole.items())
            after = {length: n - times * whole.get(length, 0) for length, n in left.items()}
            step = (tuple(sorted(whole.items(), reverse=True)), times)
            stack.append(({length: n for length, n in after.items() if n},
                          tokens - times * sum(a * b for a, b in whole.items()), bins + times, (path, step)))
    return best


def _places(fillings: list[tuple[Filling, int]]) -> pd.DataFrame:
    """Where the pieces of each length go: runs of piece numbers and the sequences they fill."""
    rows, taken, sequence = [], {}, 0
    for filling, times in fillings:
        offset = 0
        for length, copies in filling:
            first = taken.get(length, 0)
            rows.append((length, first, copies, sequence, offset))
            taken[length] = first + times * copies
            offset += length * copies
        sequence += times
    table = pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"])
    return table.sort_values(["length", "first"], ignore_index=True).astype("int64")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Pack all ``documents`` into as few sequences of ``capacity`` tokens as the search finds.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. A null or empty text is one piece holding only the end id; a
    null ``doc_id`` stays null; repeated rows are packed once each; an empty
    table gives an empty result. The driver sees one count per length.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "pieces")
    with_blocks(document_pieces(documents, tokenizer, capacity)).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(complete_bins(counts, capacity))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One sortable key per run: the length, then the first piece number.
        keys = places["length"].to_numpy() * (1 << 48) + places["first"].to_numpy()
        for batch in batches:
            number = batch.pop("number").to_numpy()
            length = batch["length"].to_numpy()
            run = places.iloc[np.searchsorted(keys, length * (1 << 48) + number, "right") - 1]
            nth, copies = number - run["first"].to_numpy(), run["copies"].to_numpy()
            yield batch.assign(sequence_id=run["sequence"].to_numpy() + nth // copies,
                               offset=run["offset"].to_numpy() + nth % copies * length)

    numbered = number_rows(pieces, "length", ["doc_id", "piece"], "number")
    return (numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
            .mapInPandas(place, PIECES + ", sequence_id long, offset long"))
