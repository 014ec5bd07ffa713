"""Tests that queries with a SQL equivalent match their reference SQL on edge-case data."""

import pytest

from farehouse.plans.bronze import queries as bronze
from farehouse.plans.dashboard import queries as dashboard
from farehouse.plans.gold import queries as gold
from farehouse.plans.gold import sql as gold_sql
from farehouse.plans.medallion import queries as medallion
from farehouse.plans.medallion import sql as medallion_sql
from farehouse.plans.silver import queries as silver
from tests.compare import assert_matches_sql

ORDERED_REFERENCE_SQL = {
    gold.gold_hourly_metrics: gold_sql.HOURLY_METRICS,
    gold.gold_daily_metrics: gold_sql.DAILY_METRICS,
    gold.gold_payment_metrics: gold_sql.PAYMENT_METRICS,
    medallion.medallion_resume: medallion_sql.STAGED_HOURLY_METRICS,
}


@pytest.mark.parametrize("query", ORDERED_REFERENCE_SQL)
def test_rows_and_order_match_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir),
        awkward_dir,
        ORDERED_REFERENCE_SQL[query],
        ordered=True,
    )
