"""Reading rules for raw export text.

Raw exports keep every value as text. Staging reads each value by one rule per
column; every rule returns a pair of column expressions:

* ``missing`` -- the value is NULL, blank, or one of the missing-value tokens
  after trimming;
* ``parsed``  -- the typed value, or NULL when the text does not parse or does
  not fit its type.

A value is *malformed* when it is not missing and ``parsed`` is NULL. All rules
are native SQL expressions, so they run inside whole-stage code generation.
Each staging rule is written as one SQL expression over a column name, which
keeps building a plan for many columns cheap; the lenient rules used inside
array functions take Column arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that exports use for a missing value (compared after trimming).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>"]

# Characters trimmed from both ends of a raw value.
WHITESPACE = " \t\n\r\f\u000b"

# Shape of a plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Month/day/four-digit-year with one or two digits for month and day; there is no year 0000.
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"
# The same date, a space and a 12-hour clock time with AM or PM in any case.
MDY_CLOCK_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]$"

MDY_PATTERN = "M/d/yyyy"
MDY_CLOCK_PATTERN = "M/d/yyyy h:mm:ss a"

# Wide enough for any integer part that still fits an int or bigint after rounding.
_WORK_DECIMAL = "decimal(38,18)"
# More than 17 fraction digits of which a later one isn't 0: a single 1 in their place rounds the same way.
LONG_FRACTION = r"^([+-]?[0-9]*\.[0-9]{17})[0-9]*[1-9][0-9]*$"


def _literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly (unicode escapes)."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in text) + "'"


_TOKENS_SQL = "(" + ", ".join(_literal(t) for t in MISSING_TOKENS) + ")"
_WHITESPACE_SQL = _literal(WHITESPACE)


@dataclass(frozen=True)
class Reading:
    """Outcome of reading one raw value."""

    missing: Column
    parsed: Column
    missing_sql: str = ""
    parsed_sql: str = ""

    @property
    def malformed(self) -> Column:
        if self.missing_sql and self.parsed_sql:
            # In this order, a value that parses is never compared with the missing tokens again.
            return F.expr(f"({self.parsed_sql}) IS NULL AND NOT ({self.missing_sql})")
        return self.parsed.isNull() & ~self.missing


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _trimmed_sql(column: str) -> str:
    return f"btrim({_name(column)}, {_WHITESPACE_SQL})"


def _missing_sql(column: str) -> str:
    return f"({_name(column)} IS NULL OR {_trimmed_sql(column)} IN {_TOKENS_SQL})"


def _present_sql(column: str) -> str:
    """The trimmed text, or NULL when the value is missing."""
    t = _trimmed_sql(column)
    return f"(CASE WHEN {t} IN {_TOKENS_SQL} THEN NULL ELSE {t} END)"


def _reading(column: str, parsed_sql: str) -> Reading:
    missing_sql = _missing_sql(column)
    return Reading(F.expr(missing_sql), F.expr(parsed_sql), missing_sql, parsed_sql)


def _exact_sql(text: str) -> str:
    # Only texts of 19 or more characters can have a long fraction, and few are that long.
    rounded = f"regexp_replace({text}, {_literal(LONG_FRACTION)}, {_literal('$11')})"
    return (f"(CASE WHEN {text} RLIKE {_literal(DECIMAL_TEXT)} "
            f"THEN try_cast(CASE WHEN length({text}) > 18 THEN {rounded} ELSE {text} END AS {_WORK_DECIMAL}) END)")


def trimmed(col: Column) -> Column:
    return F.btrim(col, F.lit(WHITESPACE))


def whole_number(column: str, spark_type: str = "bigint") -> Reading:
    """Integer text only (an optional sign and digits).

    Spark's string-to-integer cast accepts exactly that shape (NULL otherwise,
    including on overflow), so it is the whole rule.
    """
    return _reading(column, f"try_cast({_present_sql(column)} AS {spark_type})")


def rounded_integer(column: str, spark_type: str = "int") -> Reading:
    """A decimal number rounded half to even, then fitted to ``spark_type``.

    ``12.0`` gives 12, ``12.5`` gives 12 and ``13.5`` gives 14. Plain integer
    text, by far the common case, takes the direct integer cast; only other
    text goes through the decimal shape check and exact rounding.
    """
    t = _present_sql(column)
    return _reading(column, f"coalesce(try_cast({t} AS {spark_type}), "
                            f"try_cast(bround({_exact_sql(t)}, 0) AS {spark_type}))")


def rounded_decimal(column: str, precision: int = 10, scale: int = 2) -> Reading:
    """A decimal number rounded half away from zero to ``scale`` places.

    ``2.675`` gives 2.68. Values too large for the precision are malformed.
    """
    t = _present_sql(column)
    return _reading(column, f"try_cast(round({_exact_sql(t)}, {scale}) "
                            f"AS decimal({precision},{scale}))")


def mdy_date(column: str) -> Reading:
    """A real calendar date written month/day/four-digit year (year 0001 or later)."""
    t = _present_sql(column)
    return _reading(column, f"(CASE WHEN {t} RLIKE {_literal(MDY_TEXT)} "
                            f"THEN try_to_date({t}, {_literal(MDY_PATTERN)}) END)")


def mdy_clock_date(column: str) -> Reading:
    """The calendar date of a 12-hour timestamp such as ``1/20/2026 11:59:59 pm``.

    The time must be present and valid (hour 1 to 12); only the date is kept.
    """
    t = _present_sql(column)
    date = f"to_date(try_to_timestamp(upper({t}), {_literal(MDY_CLOCK_PATTERN)}))"
    return _reading(column, f"(CASE WHEN {t} RLIKE {_literal(MDY_CLOCK_TEXT)} "
                            f"THEN {date} END)")


def lenient_mdy_date(col: Column) -> Column:
    """Date of untrimmed ``M/d/yyyy`` text, NULL when it does not parse."""
    return F.when(col.rlike(MDY_TEXT), F.try_to_date(col, MDY_PATTERN))


def lenient_mdy_clock_date(col: Column) -> Column:
    """Date of untrimmed ``M/d/yyyy h:mm:ss a`` text, NULL when it does not parse."""
    stamp = F.try_to_timestamp(F.upper(col), F.lit(MDY_CLOCK_PATTERN))
    return F.when(col.rlike(MDY_CLOCK_TEXT), F.to_date(stamp))
