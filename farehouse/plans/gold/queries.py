"""Gold-layer jobs that run against a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.joins import null_safe_join
from farehouse.plans.bronze.newest import split_latest_load
from farehouse.plans.fares.training import SAMPLE_SIZE, get_training_sample
from farehouse.plans.gold import breakdowns, by_date, estimates, metrics
from farehouse.plans.silver.clean import clean_trips
from farehouse.plans.silver.queries import read_bronze, read_clean_trips
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import DATE_METRICS


def gold_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of trip counts, averages and revenue by hour of day."""
    return metrics.HOURLY.rebuild(
        Lakehouse.scratch(spark), read_clean_trips(spark, data_dir)
    )


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of trip counts, averages and revenue by day of week."""
    return metrics.DAILY.rebuild(
        Lakehouse.scratch(spark), read_clean_trips(spark, data_dir)
    )


def gold_payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of trip counts, averages and revenue by payment type."""
    return metrics.PAYMENT.rebuild(
        Lakehouse.scratch(spark), read_clean_trips(spark, data_dir)
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from older loads, merge the latest load and report trips added per group."""
    lake = Lakehouse.scratch(spark)
    load = split_latest_load(read_bronze(spark, data_dir))
    join_keys = ["metric_table", "group_key"]
    metrics.rebuild_gold(lake, clean_trips(load.older_rows))
    counts_before = metrics.read_all_metrics(lake).selectExpr(
        *join_keys, "total_trips AS trips_before"
    )
    metrics.merge_into_gold(lake, clean_trips(load.rows), load.label)
    return null_safe_join(
        metrics.read_all_metrics(lake), counts_before, join_keys, "left"
    ).selectExpr(
        *join_keys,
        "total_trips",
        "total_trips - coalesce(trips_before, 0) AS trips_added",
        "avg_fare",
        "total_revenue",
    )


def gold_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-date metrics from older loads, then backfill the dates in the latest load."""
    lake = Lakehouse.scratch(spark)
    load = split_latest_load(read_bronze(spark, data_dir))
    by_date.rebuild_date_metrics(lake, clean_trips(load.older_rows))
    by_date.backfill_date_metrics(lake, clean_trips(load.rows), load.label)
    output_columns = [
        "pickup_date",
        "total_trips",
        "avg_fare",
        "avg_distance",
        "total_revenue",
    ]
    return (
        lake[DATE_METRICS]
        .read()
        .selectExpr(*output_columns, f"last_load = '{load.label}' AS refreshed")
    )


def gold_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics by pickup zone, with each zone's share of trips and busiest hour."""
    trips = read_clean_trips(spark, data_dir)
    return breakdowns.rebuild_zone_metrics(Lakehouse.scratch(spark), trips)


def gold_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent destinations for each pickup zone."""
    return breakdowns.find_top_routes(read_clean_trips(spark, data_dir))


def gold_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a metrics cube over hour, day of week and payment type."""
    return breakdowns.build_metrics_cube(read_clean_trips(spark, data_dir))


def gold_revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by payment type, broken down by charge."""
    return breakdowns.compute_revenue_components(read_clean_trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of fare, distance and duration by hour."""
    return estimates.compute_hourly_quantiles(read_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day, per month and overall."""
    return estimates.estimate_distinct_routes(read_clean_trips(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for a significant share of all trips (heavy hitters)."""
    return estimates.find_busiest_routes(read_clean_trips(spark, data_dir))


def approx_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly metrics from the training sample to check how representative it is."""
    trips = read_clean_trips(spark, data_dir)
    trip_count = trips.count()
    sample = get_training_sample(trips, total=trip_count)
    return estimates.estimate_hourly_metrics(
        sample, min(SAMPLE_SIZE, trip_count), trip_count
    )
