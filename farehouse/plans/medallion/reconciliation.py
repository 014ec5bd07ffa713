"""Reconciliation of row counts and amounts from stage to gold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from farehouse.functions.numbers import finite_sum
from farehouse.functions.text import regexp_full_match
from farehouse.operators.grouping import aggregate, union_all
from farehouse.operators.rules import passes_all
from farehouse.operators.scratch import create_small_df
from farehouse.plans.bronze.convert import convert_rows
from farehouse.plans.bronze.load import YEAR_PATTERN
from farehouse.plans.gold.metrics import METRIC_TABLES, read_all_metrics
from farehouse.plans.silver.clean import CLEANING_RULES, with_time_features
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import BRONZE_TRIPS, SILVER_TRIPS

_GOLD_LAYERS = tuple(f"gold_{table.title}" for table in METRIC_TABLES)
RECONCILIATION_CATEGORIES = (
    "staged",
    "not_selected",
    "rejected",
    "bronze",
    "filtered",
    "silver",
    *_GOLD_LAYERS,
)

# (category, components) pairs: a category's trip count must equal the sum over its components.
_BALANCE_CHECKS = (
    ("staged", ("not_selected", "rejected", "bronze")),
    ("bronze", ("filtered", "silver")),
    *(("silver", (layer,)) for layer in _GOLD_LAYERS),
)


class ReconciliationError(RuntimeError):
    """Raised when trips are lost or duplicated between two layers."""


def reconcile(
    lake: Lakehouse, staged_dfs: Sequence[DataFrame], pattern: str = YEAR_PATTERN
) -> DataFrame:
    """Return the trip count and the sum of finite amounts for each layer and drop reason.

    ``staged_dfs`` holds all staged rows, one DataFrame per schema. The other figures are computed
    independently from each stored table. Raises ``ReconciliationError`` on a trip count mismatch.
    """
    stage_drop_reason = f"""CASE
        WHEN NOT {regexp_full_match("file_path", pattern)} THEN 'not_selected'
        WHEN is_rejected THEN 'rejected'
    END"""
    bronze_drop_reason = f"if({passes_all(CLEANING_RULES)}, NULL, 'filtered')"
    gold_entries = aggregate(
        read_all_metrics(lake),
        ["concat('gold_', metric_table) AS layer"],
        "sum(total_trips) AS trips",
        f"{finite_sum('total_revenue')} AS amount",
    )
    entries = union_all(
        [
            _build_reconciliation_entries(
                convert_rows(staged_dfs), "staged", stage_drop_reason
            ),
            _build_reconciliation_entries(
                with_time_features(lake[BRONZE_TRIPS].read()),
                "bronze",
                bronze_drop_reason,
            ),
            _build_reconciliation_entries(lake[SILVER_TRIPS].read(), "silver"),
            gold_entries,
        ]
    )
    trip_counts = dict.fromkeys(RECONCILIATION_CATEGORIES, 0)
    amounts = dict.fromkeys(RECONCILIATION_CATEGORIES, 0.0)
    for entry in entries.collect():
        trip_counts[entry.layer] += entry.trips
        amounts[entry.layer] += entry.amount
    _check_balance(trip_counts)
    return create_small_df(
        lake.spark,
        (
            (category, trip_counts[category], amounts[category])
            for category in RECONCILIATION_CATEGORIES
        ),
        {"layer": "string", "trips": "bigint", "amount": "double"},
    )


def _build_reconciliation_entries(
    df: DataFrame, layer: str, drop_reason_expr: str = "string(NULL)"
) -> DataFrame:
    """Aggregate all rows under ``layer``, and dropped rows under their drop reason as well."""
    totals_by_reason = aggregate(
        df,
        [f"{drop_reason_expr} AS way_out"],
        "count(*) AS trips",
        f"{finite_sum('total_amount')} AS amount",
    )
    category_expr = f"explode(array_compact(array('{layer}', way_out))) AS layer"
    return totals_by_reason.selectExpr(category_expr, "trips", "amount")


def _check_balance(trip_counts: Mapping[str, int]) -> None:
    mismatches = [
        f"{category} has {trip_counts[category]} trips, but {' + '.join(components)} has {component_total}"
        for category, components in _BALANCE_CHECKS
        if (component_total := sum(trip_counts[component] for component in components))
        != trip_counts[category]
    ]
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))
