"""Declared data checks. Each check returns its violations; it passes when there are none.

Row rules (not null, accepted range, scoped rules) are evaluated for all
columns of a model in one aggregation pass with ``count_if``; key rules
(unique, accepted values) are one grouped aggregation each. The suite then
unions the small per-check results, so checking never collects model rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check on one model column."""

    model: str
    column: str
    kind: str  # not_null, unique, accepted_range, accepted_values
    min_value: float | None = None
    max_value: float | None = None
    values: tuple = field(default_factory=tuple)
    scope: str | None = None  # SQL predicate limiting the rows the rule applies to

    def __post_init__(self):
        if self.kind == "accepted_range" and self.min_value is None and self.max_value is None:
            raise ValueError("an accepted_range check needs at least one bound")


def _scoped(df: DataFrame, check: Check) -> DataFrame:
    return df.where(F.expr(check.scope)) if check.scope else df


def _range_violation(col: Column, lo, hi) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (col < F.lit(lo))
    if hi is not None:
        cond = cond | (col > F.lit(hi))
    return cond


def _row_violation(check: Check) -> Column:
    col = F.col(check.column)
    if check.kind == "not_null":
        violation = col.isNull()
    elif check.kind == "accepted_range":
        violation = F.coalesce(_range_violation(col, check.min_value, check.max_value), F.lit(False))
    else:
        raise ValueError(f"{check.kind} is not a row rule")
    if check.scope:
        violation = F.expr(check.scope) & violation
    return F.coalesce(violation, F.lit(False))


def not_null_violations(df: DataFrame, column: str, scope: str | None = None) -> DataFrame:
    """Rows (within ``scope``) whose ``column`` is NULL."""
    return _scoped(df, Check("", column, "not_null", scope=scope)).where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring in two or more rows, with its count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def range_violations(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive bounds; NULL passes."""
    check = Check("", column, "accepted_range", min_value, max_value)
    return df.where(_row_violation(check))


def accepted_values_violations(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside ``values``, with its row count."""
    col = F.col(column)
    return (df.where(col.isNotNull() & ~col.isin(list(values)))
            .groupBy(col.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def row_rule_failures(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of several row rules on one model, in a single pass."""
    aggs = [F.count_if(_row_violation(c)).alias(f"_f{i}") for i, c in enumerate(checks)]
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c.column).alias("column_name"),
                 F.lit(c.kind).alias("check"), F.col(f"_f{i}").alias("failures"))
        for i, c in enumerate(checks)])
    return totals.select(F.inline(rows))


def key_rule_failures(df: DataFrame, check: Check) -> DataFrame:
    """Failure count (violating distinct values) of a unique or accepted-values rule."""
    if check.kind == "unique":
        violations = unique_violations(df, check.column)
    elif check.kind == "accepted_values":
        violations = accepted_values_violations(df, check.column, check.values)
    else:
        raise ValueError(f"{check.kind} is not a key rule")
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.model).alias("model"), F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check"), "failures")


def run_checks(models: Callable[[str], DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: model, column_name, check, failures, passed (in declared order)."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind in ("not_null", "accepted_range"):
            by_model.setdefault(check.model, []).append(check)
    for model, model_checks in by_model.items():
        parts.append(row_rule_failures(models(model), model, model_checks))
    for check in checks:
        if check.kind in ("unique", "accepted_values"):
            parts.append(key_rule_failures(models(check.model), check))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    order = F.create_map(*[x for i, c in enumerate(checks)
                           for x in (F.lit(f"{c.model}|{c.column}|{c.kind}"), F.lit(i))])
    key = F.concat_ws("|", "model", "column_name", "check")
    return (result.select("model", "column_name", "check", F.col("failures").cast("bigint"),
                          (F.col("failures") == 0).alias("passed"))
            .orderBy(order[key]))


# The declared checks on the staged tables and marts.
_SCOPE_KNOWN_STEPS_POSITIVE_BASELINE = "total_steps IS NOT NULL AND baseline_steps > 0"

DECLARED_CHECKS: list[Check] = [
    Check("stg_daily_activity", "user_id", "not_null"),
    Check("stg_daily_activity", "activity_date", "not_null"),
    Check("stg_sleep", "user_id", "not_null"),
    Check("stg_sleep", "sleep_date", "not_null"),
    Check("user_daily_activity", "user_id", "not_null"),
    Check("user_daily_activity", "activity_date", "not_null"),
    Check("user_daily_activity", "user_day_id", "not_null"),
    Check("daily_user_summary", "user_id", "not_null"),
    Check("daily_user_summary", "activity_date", "not_null"),
    Check("daily_user_summary", "user_day_id", "not_null"),
    Check("mart_daily_health_metrics", "user_id", "not_null"),
    Check("mart_daily_health_metrics", "activity_date", "not_null"),
    Check("mart_daily_health_metrics", "user_day_id", "not_null"),
    Check("user_baseline_activity", "user_id", "not_null"),
    Check("user_baseline_activity", "baseline_start_date", "not_null"),
    Check("user_baseline_activity", "baseline_end_date", "not_null"),
    Check("user_baseline_activity", "baseline_steps", "not_null"),
    Check("user_activity_deviation", "user_id", "not_null"),
    Check("user_activity_deviation", "activity_date", "not_null"),
    Check("user_activity_deviation", "user_day_id", "not_null"),
    Check("user_activity_deviation", "baseline_steps", "not_null"),
    Check("user_activity_deviation", "steps_pct_of_baseline", "not_null",
          scope=_SCOPE_KNOWN_STEPS_POSITIVE_BASELINE),
    Check("mart_data_volume_anomaly", "metric_date", "not_null"),
    Check("mart_data_volume_anomaly", "row_count", "not_null"),
    Check("user_daily_activity", "user_day_id", "unique"),
    Check("daily_user_summary", "user_day_id", "unique"),
    Check("mart_daily_health_metrics", "user_day_id", "unique"),
    Check("user_activity_deviation", "user_day_id", "unique"),
    Check("mart_data_volume_anomaly", "metric_date", "unique"),
    Check("user_daily_activity", "total_steps", "accepted_range", 0, 100000),
    Check("user_activity_deviation", "total_steps", "accepted_range", 0, 100000),
    Check("mart_daily_health_metrics", "sleep_efficiency_ratio", "accepted_range", 0, 1),
    Check("user_baseline_activity", "baseline_steps", "accepted_range", 1, None),
    Check("user_activity_deviation", "baseline_steps", "accepted_range", 1, None),
    Check("mart_data_volume_anomaly", "row_count_anomaly_flag", "accepted_values",
          values=(True, False)),
]
