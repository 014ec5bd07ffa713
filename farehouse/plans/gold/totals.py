"""Additive trip totals (sums and counts) and the metrics derived from them.

Every gold result is computed in two steps. Trips are first pre-aggregated at the finest grain
needed, which is the only step that reads trip-level data. The totals can then be cheaply rolled up
to a coarser grain or merged across loads. Spark prunes unused totals before scanning.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from farehouse.functions.numbers import round_to_cents
from farehouse.operators.grouping import aggregate
from farehouse.tables import MEASURES, TOTAL_COLUMNS

# SQL expression over the totals for each metric. Nulls are ignored; all-null input yields null.
METRICS = {
    **{f"avg_{name}": f"try_divide({name}_sum, {name}_count)" for name in MEASURES},
    "total_revenue": "total_amount_sum",
}

SUMMED_TOTALS = tuple(f"sum({name}) AS {name}" for name in TOTAL_COLUMNS)


def aggregate_trip_totals(trips: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Group clean trips by ``keys`` and compute the trip count and each measure's sum and count."""
    sums = (f"sum({column}) AS {name}_sum" for name, column in MEASURES.items())
    counts = (f"count({column}) AS {name}_count" for name, column in MEASURES.items())
    return aggregate(trips, keys, "count(*) AS total_trips", *sums, *counts)


def roll_up_totals(
    totals: DataFrame, keys: Iterable[str], *extra_aggregates: str
) -> DataFrame:
    """Roll up totals to the coarser grain defined by ``keys``."""
    return aggregate(totals, keys, *SUMMED_TOTALS, *extra_aggregates)


def select_metrics(
    totals: DataFrame, columns: Iterable[str], rounded: bool = False
) -> DataFrame:
    """Select ``columns``, deriving metrics from totals. Round metrics to cents if ``rounded``."""

    def to_select_expr(name: str) -> str:
        if name not in METRICS:
            return name
        return (
            f"{round_to_cents(METRICS[name]) if rounded else METRICS[name]} AS {name}"
        )

    return totals.selectExpr(*map(to_select_expr, columns))
