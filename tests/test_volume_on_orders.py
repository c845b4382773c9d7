"""The volume-anomaly operator on order dates: gaps, anomalies and exact 30% ties."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck
from trackwell.operators import volume

ORDER_DATE_VOLUME_SQL = """
WITH counts AS (SELECT o_orderdate AS metric_date, CAST(count(*) AS BIGINT) AS row_count
                FROM orders GROUP BY o_orderdate),
framed AS (SELECT metric_date, row_count, sum(row_count) OVER w AS s, count(row_count) OVER w AS n
           FROM counts WINDOW w AS (ORDER BY metric_date ASC NULLS LAST
                                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT metric_date, row_count, CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n END,
       coalesce(n > 0 AND s <> 0 AND 10 * abs(row_count * n - s) > 3 * s, false)
FROM framed"""

# Distinct order dates, dates flagged, and dates exactly at 30% per scale.
FIGURES = {"sf0.001": (1094, 473, 152), "sf0.01": (2399, 1144, 28), "sf0.1": (2405, 65, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_order_date_volume(spark, sf001, folder):
    tables = sf001.replace("sf0.01", folder)
    orders = spark.read.parquet(f"{tables}/orders.parquet")
    result = volume.volume_anomalies(orders, "o_orderdate")
    assert_same(result, duck(tables), ORDER_DATE_VOLUME_SQL)
    rows = result.collect()
    ties = sum(1 for r in rows if r.trailing_avg_row_count
               and abs(abs(r.row_count - r.trailing_avg_row_count)
                       - 0.3 * r.trailing_avg_row_count) < 1e-9)
    dates, flagged, at_threshold = FIGURES[folder]
    assert len(rows) == dates
    assert sum(r.row_count_anomaly_flag for r in rows) == flagged
    assert ties == at_threshold
