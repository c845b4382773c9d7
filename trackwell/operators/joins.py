"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a key-only side may have to be broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def as_lookup(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df``, one short row per key, marked so that a join looks its rows up and never sorts the other side.

    A sort would hold all rows of a heavy key in one task. ``df`` is counted, so
    it should be written already.
    """
    return F.broadcast(df) if df.count() <= max_rows else df.hint("shuffle_hash")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       bound: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Counting first proves the bound; the caller should pass a narrow frame
    (a few key columns), so the bound also bounds its bytes. ``bound`` is an
    optional cheaper frame with at least as many rows as ``df`` (for example
    the file listing that candidate keys come from), counted instead.
    """
    rows = (bound if bound is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
