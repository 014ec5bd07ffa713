"""Metrics by calendar date, updated incrementally by rewriting only the dates in each load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farehouse.functions.wall_clock import date_of
from farehouse.plans.gold.totals import (
    roll_up_totals,
    select_metrics,
    aggregate_trip_totals,
)
from farehouse.schemas import PICKUP
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import DATE_METRICS


def rebuild_date_metrics(
    lake: Lakehouse, trips: DataFrame, label: str = "full"
) -> None:
    """Create or replace the date metrics table from all clean trips."""
    lake[DATE_METRICS].replace(
        _build_metric_rows(_aggregate_by_date(trips), label), label
    )


def backfill_date_metrics(lake: Lakehouse, new_trips: DataFrame, label: str) -> None:
    """Upsert metrics for the dates in a load, including late-arriving trips. Idempotent per label.

    Each row stores its totals, so historical trips are not read. Sets ``last_load`` to ``label``.
    """
    table = lake[DATE_METRICS]
    new_totals = _aggregate_by_date(new_trips).selectExpr("*", "true AS is_new")
    combined_totals = new_totals.unionByName(
        table.read_or_empty(), allowMissingColumns=True
    )
    updated_totals = roll_up_totals(
        combined_totals, ["pickup_date"], "any(is_new) AS is_touched"
    ).filter("is_touched")
    table.append(_build_metric_rows(updated_totals, label), label)


def _aggregate_by_date(trips: DataFrame) -> DataFrame:
    return aggregate_trip_totals(trips, [f"{date_of(PICKUP)} AS pickup_date"])


def _build_metric_rows(totals: DataFrame, label: str) -> DataFrame:
    return select_metrics(
        totals.withColumn("last_load", lit(label)), DATE_METRICS.columns
    )
