"""Silver-layer jobs and reports that run against a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.bronze.newest import split_latest_load
from farehouse.plans.silver import clean, reports
from farehouse.sources.exports import read_export
from farehouse.sources.lakehouse import Lakehouse


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "bronze_trips")


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the exported bronze trips. Most other queries use this as their input."""
    return clean.clean_trips(read_bronze(spark, data_dir))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of valid trips with pickup hour, day of week and duration."""
    return clean.rebuild_silver(Lakehouse.scratch(spark), read_bronze(spark, data_dir))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of invalid trips and the rules each one failed."""
    return clean.rebuild_quarantine(
        Lakehouse.scratch(spark), read_bronze(spark, data_dir)
    )


def silver_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of trips dropped by each cleaning rule."""
    return reports.build_cleaning_report(read_bronze(spark, data_dir))


def silver_yield_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of trips dropped by cleaning, per load and vendor."""
    return reports.compute_yield_by_load(read_bronze(spark, data_dir))


def silver_refunded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from clean trips whose refund records were dropped by cleaning."""
    return reports.compute_refunded_revenue(read_bronze(spark, data_dir))


def silver_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from older loads, append the latest load and return the growth by month.

    The append runs twice to simulate a scheduler retry. It is idempotent, so the load counts once.
    """
    lake = Lakehouse.scratch(spark)
    load = split_latest_load(read_bronze(spark, data_dir))
    clean.rebuild_silver(lake, load.older_rows)
    clean.append_to_silver(lake, load.rows, load.label)
    clean.append_to_silver(lake, load.rows, load.label)
    return reports.compute_growth_by_month(lake)
