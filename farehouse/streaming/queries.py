"""Run each streaming job to completion on exported tables and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from farehouse import tables
from farehouse.plans.bronze.load import YEAR_PATTERN
from farehouse.plans.fares.queries import read_models
from farehouse.plans.gold.metrics import read_all_metrics
from farehouse.sources.exports import stream_export
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.stage import filter_by_path
from farehouse.streaming import clock_hours, fares, trips_once
from farehouse.streaming.sinks import StreamRunner, await_all


def stream_clock_hour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by clock hour, and route late-arriving trips to a side table."""
    lake = Lakehouse.scratch(spark)
    await_all(
        clock_hours.start_clock_hour_metrics(
            StreamRunner(lake), _read_bronze_stream(spark, data_dir)
        ),
        clock_hours.start_late_trips(
            StreamRunner(lake), _read_bronze_stream(spark, data_dir)
        ),
    )
    return lake[tables.CLOCK_HOUR_METRICS].read_or_empty()


def stream_trips_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream."""
    lake = Lakehouse.scratch(spark)
    await_all(
        trips_once.start_trip_deduplication(
            StreamRunner(lake), _read_bronze_stream(spark, data_dir)
        )
    )
    return (
        lake[tables.DISTINCT_TRIPS].read_or_empty().drop("pickup_date", "pickup_month")
    )


def stream_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each clean trip's fare as it arrives."""
    lake = Lakehouse.scratch(spark)
    models = read_models(spark, data_dir)
    await_all(
        fares.start_scoring(
            StreamRunner(lake), _read_bronze_stream(spark, data_dir), models
        )
    )
    return lake[tables.SCORED_TRIPS].read_or_empty()


def stream_fare_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the latest saved model's error over sliding seven-day windows."""
    lake = Lakehouse.scratch(spark)
    models = read_models(spark, data_dir)
    await_all(
        fares.start_error_monitor(
            StreamRunner(lake), _read_bronze_stream(spark, data_dir), models
        )
    )
    return lake[tables.FARE_ERROR_WINDOWS].read_or_empty()


def stream_fare_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit the linear model on all trips to date, with one version per load."""
    lake = Lakehouse.scratch(spark)
    await_all(
        fares.start_refit(StreamRunner(lake), _read_bronze_stream(spark, data_dir))
    )
    return lake[tables.MODEL_VERSIONS].read_or_empty()


def _read_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_export(spark, data_dir, "bronze_trips")
