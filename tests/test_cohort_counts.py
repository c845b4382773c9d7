"""Daily cohort counts and the join with baselines hold a bounded number of rows in a task."""

from __future__ import annotations

import datetime as dt
from trackwell.operators.joins import as_lookup


def test_rows_are_never_sorted_to_look_up_their_baseline(spark):
    rows = spark.range(100).selectExpr("id % 7 AS user_id", "id AS steps")
    baselines = spark.range(5).selectExpr("id AS user_id", "id * 10 AS baseline")
    for most, join in ((5, "BroadcastHashJoin"), (4, "ShuffledHashJoin")):
        joined = rows.join(as_lookup(baselines, max_rows=most), "user_id", "left")
        assert join in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 100
