"""Removing boilerplate lines that occur on many sites.

How widely a line is spread is the number of distinct sites that have it. One
HyperLogLog sketch per line, merged in the aggregation, estimates that number
in bounded space. Only lines whose estimate lies near the threshold are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwell.llm.tables import saved, text_key

MIN_SITES = 4
SKETCH_BITS = 10
NEAR = 0.2
"""Estimates within this share of the threshold are recounted; six times the sketch's standard error."""


def _lines(documents: DataFrame, site: str) -> DataFrame:
    """Every line that isn't blank: its key, its site, and the document and place it has."""
    document = F.struct(F.col("doc_id").alias("doc_id"), text_key().alias("text"))
    lines = documents.select(document.alias("document"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                             F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return (lines.withColumn("line", F.regexp_replace("line", r"^\s+|\s+$", "")).where("line != ''")
            .select("document", "site", "place", text_key("line").alias("line")))


def widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of lines on at least ``min_sites`` distinct sites, and the first place of each.

    A null site counts as a site of its own.
    """
    lines = _lines(documents, site)
    estimated = saved(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
             F.min(F.struct("document", "place")).alias("first"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    clear = F.col("sites") > min_sites * (1 + NEAR)
    near = estimated.where(~clear)
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return (estimated.where(clear).select("line", "first")
            .unionByName(near.join(exact, "line", "left_semi").select("line", "first")))


def remove_widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Remove lines found on ``min_sites`` sites or more from all documents but the first that has them.

    Takes and returns all columns of ``documents``; only ``text`` changes, and
    all documents stay, even if no line is left. Lines are compared without
    the white space around them; blank lines never count. The first place has
    the smallest ``doc_id`` (null first). Rows equal in ``doc_id`` and
    ``text`` are treated alike. A null text stays null.
    """
    spread = saved(widespread_lines(documents, site, min_sites), "widespread-lines")
    here = F.struct("document", "place")
    removed = (_lines(documents, site).join(spread, "line").where(here != F.col("first"))
               .groupBy("document").agg(F.collect_set("place").alias("places"))
               .select(F.col("document.doc_id").alias("id"), F.col("document.text").alias("key"), "places"))
    rows = documents.select(F.struct("*").alias("row"))
    cleaned = (rows.join(removed, F.col("row.doc_id").eqNullSafe(F.col("id")) & (text_key("row.text") == F.col("key")), "left")
               .select(F.when(F.col("places").isNull(), F.col("row"))
                       .otherwise(F.col("row").withField("text", _without("row.text", "places"))).alias("row")))
    return cleaned.select("row.*")


def _without(text: str, places: str) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains(places, place))
    return F.array_join(kept, "\n")
