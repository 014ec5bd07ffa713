"""Dashboard queries. Each first builds its upstream tables from the exported trips."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.dashboard import datasets
from farehouse.plans.fares.queries import (
    fare_batch_scoring,
    read_predicted_trips,
    build_trained_lakehouse,
)
from farehouse.plans.gold.metrics import HOURLY, rebuild_gold
from farehouse.plans.silver.queries import read_clean_trips
from farehouse.sources.lakehouse import Lakehouse


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold and return the chart series for the hourly, daily and payment tabs."""
    lake = Lakehouse.scratch(spark)
    rebuild_gold(lake, read_clean_trips(spark, data_dir))
    return datasets.build_metric_tabs(lake)["chart_points"]


def dashboard_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three dashboard KPIs as numbers and display strings."""
    lake = Lakehouse.scratch(spark)
    HOURLY.rebuild(lake, read_clean_trips(spark, data_dir))
    return datasets.headline_figures(lake)


def dashboard_model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained model's name, test metrics and prediction count."""
    return datasets.model_card(build_trained_lakehouse(spark, data_dir))


def dashboard_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 5,000 stored predictions from the latest saved model for the scatter plot."""
    return datasets.build_prediction_preview(fare_batch_scoring(spark, data_dir))


def dashboard_fare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin actual vs. predicted fare for all trips, as the scatter plot shows only a sample."""
    return datasets.compute_fare_density(read_predicted_trips(spark, data_dir))
