"""Typed staging of raw exports, with quarantine of unreadable rows.

Staging is one narrow projection over the raw table: no shuffle, filters and
columns are pushed to the scan, and every rule is a native expression. A row
is staged when each of its values is missing or parses; otherwise it goes to
the quarantine output, which names the failing columns. Together the two
outputs account for every raw row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwell.functions import values as V
from trackwell.schemas import ACTIVITY_RAW, SLEEP_RAW, SOURCE_FILE


def activity_readings() -> dict[str, tuple[str, V.Reading]]:
    """Raw activity column -> (staged name, reading)."""
    return {
        "Id": ("user_id", V.whole_number("Id", "bigint")),
        "ActivityDate": ("activity_date", V.mdy_date("ActivityDate")),
        "TotalSteps": ("total_steps", V.rounded_integer("TotalSteps")),
        "TotalDistance": ("total_distance", V.rounded_decimal("TotalDistance", 10, 2)),
        "VeryActiveMinutes": ("very_active_minutes", V.rounded_integer("VeryActiveMinutes")),
        "FairlyActiveMinutes": ("fairly_active_minutes", V.rounded_integer("FairlyActiveMinutes")),
        "LightlyActiveMinutes": ("lightly_active_minutes", V.rounded_integer("LightlyActiveMinutes")),
        "SedentaryMinutes": ("sedentary_minutes", V.rounded_integer("SedentaryMinutes")),
        "Calories": ("calories", V.rounded_integer("Calories")),
    }


def sleep_readings() -> dict[str, tuple[str, V.Reading]]:
    """Raw sleep column -> (staged name, reading)."""
    return {
        "Id": ("user_id", V.whole_number("Id", "bigint")),
        "SleepDay": ("sleep_date", V.mdy_clock_date("SleepDay")),
        "TotalSleepRecords": ("total_sleep_records", V.rounded_integer("TotalSleepRecords")),
        "TotalMinutesAsleep": ("total_minutes_asleep", V.rounded_integer("TotalMinutesAsleep")),
        "TotalTimeInBed": ("total_time_in_bed", V.rounded_integer("TotalTimeInBed")),
    }


def _all_readable(readings) -> Column:
    ok = F.lit(True)
    for _, reading in readings.values():
        ok = ok & ~reading.malformed
    return ok


def _keep_where(row: Column, keep: Column) -> Column:
    """Rows of ``row`` (a struct) where ``keep`` holds, as a generator.

    Parsing happens once, in the projection below the generator (where common
    subexpressions are shared). A plain filter would be pushed below that
    projection with the parsing rules substituted into its condition, parsing
    every value twice in one oversized generated method.
    """
    return F.inline(F.when(keep, F.array(row)))


def _staged(raw: DataFrame, readings) -> DataFrame:
    parsed = raw.select(
        F.struct(*[reading.parsed.alias(name) for name, reading in readings.values()]).alias("_row"),
        _all_readable(readings).alias("_ok"))
    return parsed.select(_keep_where(F.col("_row"), F.col("_ok")))


def _quarantined(raw: DataFrame, readings, raw_columns: list[str]) -> DataFrame:
    failing = F.array_compact(F.array(*[
        F.when(reading.malformed, F.lit(col)) for col, (_, reading) in readings.items()]))
    source = (F.col(SOURCE_FILE) if SOURCE_FILE in raw.columns
              else F.lit(None).cast("string"))
    checked = raw.select(*[F.col(c) for c in raw_columns], source.alias(SOURCE_FILE),
                         failing.alias("bad_columns"))
    row = F.struct(*[F.col(c) for c in raw_columns], F.col(SOURCE_FILE), F.col("bad_columns"))
    return checked.select(_keep_where(row, F.size("bad_columns") > 0))


def stage_activity(raw: DataFrame) -> DataFrame:
    """Typed daily-activity rows, one per readable raw row (repeats kept)."""
    return _staged(raw, activity_readings())


def stage_sleep(raw: DataFrame) -> DataFrame:
    """Typed sleep rows, keeping only the calendar date of each record."""
    return _staged(raw, sleep_readings())


def activity_bad_rows(raw: DataFrame) -> DataFrame:
    """Raw activity rows with at least one unreadable value, and which columns fail."""
    return _quarantined(raw, activity_readings(), ACTIVITY_RAW)


def sleep_bad_rows(raw: DataFrame) -> DataFrame:
    """Raw sleep rows with at least one unreadable value, and which columns fail."""
    return _quarantined(raw, sleep_readings(), SLEEP_RAW)


def column_profile(raw: DataFrame, table_name: str, readings) -> DataFrame:
    """Missing, malformed and parsed value counts for every raw column.

    One aggregate pass over the table (partial counts per task, a single tiny
    merge), then an unpivot to one row per column.
    """
    aggs = []
    for col, (_, reading) in readings.items():
        aggs.append(F.count_if(reading.missing).alias(f"{col}__null"))
        aggs.append(F.count_if(reading.malformed).alias(f"{col}__bad"))
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    totals = raw.agg(*aggs)
    per_column = [
        F.struct(F.lit(col).alias("column_name"),
                 F.col(f"{col}__null").alias("null_values"),
                 F.col(f"{col}__bad").alias("malformed_values"),
                 (F.col("__rows") - F.col(f"{col}__null") - F.col(f"{col}__bad")).alias("parsed_values"))
        for col in readings]
    return (totals.select(F.inline(F.array(*per_column)))
                  .select(F.lit(table_name).alias("table_name"), "column_name",
                          "null_values", "malformed_values", "parsed_values"))


def raw_column_profile(activity_raw: DataFrame, sleep_raw: DataFrame) -> DataFrame:
    """Profile of all fourteen raw data columns of both exports."""
    return (column_profile(activity_raw, "daily_activity", activity_readings())
            .unionByName(column_profile(sleep_raw, "sleep", sleep_readings())))
