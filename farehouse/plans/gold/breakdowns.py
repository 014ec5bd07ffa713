"""Breakdowns of the clean trips by zone, route, dashboard dimension and charge type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.numbers import round_to_cents
from farehouse.functions.wall_clock import month_start
from farehouse.operators.grouping import aggregate, top_per_group, with_total
from farehouse.operators.scratch import cached
from farehouse.plans.gold.metrics import compute_shared_totals
from farehouse.plans.gold.totals import (
    SUMMED_TOTALS,
    roll_up_totals,
    select_metrics,
    aggregate_trip_totals,
)
from farehouse.schemas import PICKUP
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import ZONE_METRICS

ROUTE_COLUMNS = ("pu_location_id", "do_location_id")
HAS_ROUTE = "pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"

# Charge columns that should add up to a trip's total, keyed by the alias of their sum.
CHARGES = {
    "fares": "fare_amount",
    "extras": "extra",
    "taxes": "mta_tax",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "surcharges": "improvement_surcharge",
}


def rebuild_zone_metrics(lake: Lakehouse, trips: DataFrame) -> DataFrame:
    """Create or replace the pickup zone metrics table and return the stored rows.

    Each task pre-aggregates its trips by zone and hour, so busy zones don't cause skew. Ties for
    the busiest hour go to the earliest hour.
    """
    zone_totals = roll_up_totals(
        aggregate_trip_totals(trips, ["pu_location_id", "pickup_hour"]),
        ["pu_location_id"],
        "max_by(pickup_hour, total_trips * 24 - pickup_hour) AS busiest_hour",
    )
    table = lake[ZONE_METRICS]
    with cached(zone_totals):
        zone_shares = with_total(zone_totals, "total_trips", "all_trips").selectExpr(
            "*", "total_trips / all_trips AS trip_share"
        )
        return table.read(
            [table.replace(select_metrics(zone_shares, ZONE_METRICS.columns))]
        )


def find_top_routes(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent destinations per pickup zone. Ties go to the lower zone ID."""
    route_totals = aggregate_trip_totals(trips.filter(HAS_ROUTE), ROUTE_COLUMNS)
    order_by = ["total_trips DESC", "do_location_id"]
    ranked_df = top_per_group(
        route_totals, "pu_location_id", order_by, count, "route_rank"
    )
    metrics = ["total_trips", "avg_fare", "avg_duration_minutes", "total_revenue"]
    return select_metrics(ranked_df, [*ROUTE_COLUMNS, "route_rank", *metrics])


def build_metrics_cube(trips: DataFrame) -> DataFrame:
    """Cube the metrics by hour, weekday and payment type. ``grouped_by`` names the grouping set.

    The cube runs on pre-aggregated totals to avoid expanding every trip into eight rows.
    """
    dimensions = {
        "hour": "pickup_hour",
        "day": "pickup_day_of_week",
        "payment": "payment_type",
    }
    grouping_labels = ", ".join(
        f"if(grouping({key}) = 0, '{name}', NULL)" for name, key in dimensions.items()
    )
    aggregates = [f"concat_ws('+', {grouping_labels}) AS used", *SUMMED_TOTALS]
    cube = (
        compute_shared_totals(trips)
        .cube(*dimensions.values())
        .agg(*map(expr, aggregates))
    )
    avg_columns = ["avg_fare", "avg_distance", "avg_tip", "avg_duration_minutes"]
    return select_metrics(
        cube.selectExpr("*", "if(used = '', 'all', used) AS grouped_by"),
        [
            "grouped_by",
            *dimensions.values(),
            "total_trips",
            *avg_columns,
            "total_revenue",
        ],
    )


def compute_revenue_components(trips: DataFrame) -> DataFrame:
    """Break down monthly revenue per payment type into charges and an unexplained remainder."""
    amount_columns = CHARGES | {"total_revenue": "total_amount"}
    monthly_totals = aggregate(
        trips,
        [f"{month_start(PICKUP)} AS pickup_month", "payment_type"],
        "count(*) AS total_trips",
        *(
            f"coalesce(sum({column}), 0) AS {name}"
            for name, column in amount_columns.items()
        ),
    )
    remainder_expr = " - ".join(["total_revenue", *CHARGES])
    return monthly_totals.selectExpr(
        "pickup_month",
        "payment_type",
        "total_trips",
        *(f"{round_to_cents(name)} AS {name}" for name in amount_columns),
        f"{round_to_cents(remainder_expr)} AS unexplained",
    )
