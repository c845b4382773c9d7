"""Key and name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_day_id(user_id: Column, day: Column) -> Column:
    """``<user_id>-<yyyy-MM-dd>``, such as ``1001-2026-01-20``; NULL if either part is NULL.

    ``concat`` (not ``concat_ws``) so that a NULL part gives a NULL key.
    """
    return F.concat(user_id.cast("string"), F.lit("-"), F.date_format(day, "yyyy-MM-dd"))


def clean_identifier(text: Column) -> Column:
    """Lower-case, trim, turn every character outside a-z, 0-9 and _ into _,
    collapse runs of _ and strip _ from both ends: ``Heart--Rate (v2)`` gives
    ``heart_rate_v2``."""
    lowered = F.lower(F.trim(text))
    replaced = F.regexp_replace(lowered, "[^a-z0-9_]", "_")
    collapsed = F.regexp_replace(replaced, "_+", "_")
    return F.btrim(collapsed, F.lit("_"))


def clean_object_name(text: Column) -> Column:
    """Replace each character other than an ASCII letter, digit, ., _ or - by _ (case kept)."""
    return F.regexp_replace(text, "[^A-Za-z0-9._-]", "_")
