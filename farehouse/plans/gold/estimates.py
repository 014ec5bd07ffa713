"""Metrics that tolerate approximation: quantiles, route counts and sample-based estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.literals import double_literal
from farehouse.functions.wall_clock import date_of
from farehouse.operators.grouping import aggregate, with_total
from farehouse.operators.scratch import materialize
from farehouse.plans.gold.breakdowns import HAS_ROUTE, ROUTE_COLUMNS
from farehouse.schemas import PICKUP

QUANTILE_MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")


def compute_hourly_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of fare, distance and duration by pickup hour.

    Values are counted in a distributed aggregation, then bucketed by whole dollar, mile or minute.
    Each rank is located first by bucket and then within it, so no window partition holds all values.
    """
    group_keys = ["pickup_hour", "measure"]
    measures = ", ".join(f"double({measure})" for measure in QUANTILE_MEASURES)
    values = trips.selectExpr(
        "pickup_hour", f"posexplode(array({measures})) AS (measure, value)"
    )
    counts = materialize(
        aggregate(values, [*group_keys, "value"], "count(*) AS n"), "value-counts"
    )
    counts = counts.selectExpr("*", "floor(value) AS unit")
    partition_by = "PARTITION BY pickup_hour, measure"
    target_buckets = (
        aggregate(counts, [*group_keys, "unit"], "sum(n) AS size")
        .selectExpr(
            "*",
            f"sum(size) OVER ({partition_by}) AS trips",
            f"sum(size) OVER ({partition_by} ORDER BY unit) - size AS below",
        )
        .selectExpr(
            "*", f"explode(array({', '.join(f'{p}L' for p in percentiles)})) AS pct"
        )
        .filter("100 * below < pct * trips AND pct * trips <= 100 * (below + size)")
    )
    cumulative_count_expr = (
        f"below + sum(n) OVER ({partition_by}, unit, pct ORDER BY value) AS reached"
    )
    return (
        counts.join(target_buckets, [*group_keys, "unit"])
        .selectExpr("*", cumulative_count_expr)
        .filter("100 * (reached - n) < pct * trips AND pct * trips <= 100 * reached")
        .selectExpr(
            "pickup_hour",
            f"array{QUANTILE_MEASURES}[measure] AS measure_name",
            "pct",
            "trips",
            "value AS estimate",
        )
    )


def estimate_distinct_routes(trips: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimate distinct routes per day, per month and overall with HyperLogLog (about 0.6% error).

    Trips are pre-aggregated by day and route because Spark falls back to sort-based aggregation for
    more than a few sketches. Daily sketches are then merged for the monthly and overall estimates.
    """
    route_counts = aggregate(
        trips, [f"{date_of(PICKUP)} AS day", *ROUTE_COLUMNS], "count(*) AS trips"
    )
    route_hash = f"if({HAS_ROUTE}, xxhash64({', '.join(ROUTE_COLUMNS)}), NULL)"
    daily_sketches = aggregate(
        route_counts,
        ["day"],
        "sum(trips) AS trips",
        f"hll_sketch_agg({route_hash}, {lg_config_k}) AS sketch",
    )
    period_sketches = (
        daily_sketches.selectExpr("*", "trunc(day, 'month') AS month")
        .rollup("month", "day")
        .agg(expr("sum(trips) AS trips"), expr("hll_union_agg(sketch) AS sketch"))
    )
    return period_sketches.selectExpr(
        "CASE WHEN month IS NULL THEN 'all' WHEN day IS NULL THEN 'month' ELSE 'day' END AS grain",
        "coalesce(day, month) AS period_start",
        "trips",
        "hll_sketch_estimate(sketch) AS routes",
    )


def find_busiest_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least ``min_share`` of the trips with a known route.

    The counts are exact. A frequent-items sketch would save nothing: each task's counts by route
    are as small as a sketch, and unlike sketches they are merged in parallel.
    """
    route_counts = aggregate(
        trips.filter(HAS_ROUTE), ROUTE_COLUMNS, "count(*) AS estimated_trips"
    )
    counts_with_total = with_total(route_counts, "estimated_trips", "all_trips")
    return counts_with_total.filter(
        f"estimated_trips >= {min_share!r}BD * all_trips"
    ).drop("all_trips")


def estimate_hourly_metrics(
    sample: DataFrame, sample_size: int, population_size: int
) -> DataFrame:
    """Estimate hourly trip counts and mean fares for the population from a uniform sample."""
    return aggregate(
        sample,
        ["pickup_hour"],
        "count(*) AS sampled_trips",
        f"count(*) * {double_literal(population_size)} / {sample_size} AS estimated_trips",
        "avg(fare_amount) AS avg_fare",
    )
