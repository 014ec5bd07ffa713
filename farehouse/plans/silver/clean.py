"""Filters out invalid trips and adds time features. Supports batch and streaming DataFrames."""

import logging

from pyspark.sql import DataFrame

from farehouse.functions.wall_clock import day_of_week, hour_of_day, minutes_between
from farehouse.operators.rules import Rule, get_failed_rows, passes_all
from farehouse.schemas import DROPOFF, PICKUP
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import SILVER_QUARANTINE, SILVER_TRIPS

log = logging.getLogger(__name__)

# Data quality rules, in dollars, miles, passengers and minutes. NaN fails the upper bound checks.
CLEANING_RULES = (
    Rule("fare", "fare_amount > 0 AND fare_amount < 500", ("fare_amount",)),
    Rule("distance", "trip_distance > 0 AND trip_distance < 100", ("trip_distance",)),
    Rule("passengers", "passenger_count BETWEEN 1 AND 6", ("passenger_count",)),
    Rule("time_order", f"{PICKUP} < {DROPOFF}", (PICKUP, DROPOFF)),
    Rule("duration", "trip_duration_minutes BETWEEN 1 AND 240", (PICKUP, DROPOFF)),
)


def with_time_features(bronze: DataFrame) -> DataFrame:
    """Add pickup hour, day of week and trip duration (counted as minute boundaries crossed)."""
    return bronze.selectExpr(
        "*",
        f"{hour_of_day(PICKUP)} AS pickup_hour",
        f"{day_of_week(PICKUP)} AS pickup_day_of_week",
        f"{minutes_between(PICKUP, DROPOFF)} AS trip_duration_minutes",
    )


def clean_trips(bronze: DataFrame) -> DataFrame:
    """Return the trips that pass every rule, with time features added. Does not deduplicate."""
    return with_time_features(bronze).filter(passes_all(CLEANING_RULES))


def get_quarantined_trips(bronze: DataFrame) -> DataFrame:
    """Return exactly the rows that ``clean_trips`` drops, with a ``failed_rules`` column."""
    invalid_trips = get_failed_rows(with_time_features(bronze), CLEANING_RULES)
    return invalid_trips.selectExpr(*SILVER_QUARANTINE.columns)


def rebuild_silver(
    lake: Lakehouse, bronze: DataFrame, label: str = "full"
) -> DataFrame:
    """Create or replace the silver table and return the stored rows."""
    silver = lake[SILVER_TRIPS]
    stored_df = silver.read([silver.replace(clean_trips(bronze), label)])
    log.info("%s holds %d rows", SILVER_TRIPS, stored_df.count())
    return stored_df


def append_to_silver(lake: Lakehouse, load: DataFrame, label: str) -> None:
    """Append a load's clean trips without modifying existing rows. Idempotent per ``label``."""
    lake[SILVER_TRIPS].append(clean_trips(load), label)


def rebuild_quarantine(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Create or replace the quarantine table and return the stored rows."""
    quarantine = lake[SILVER_QUARANTINE]
    return quarantine.read([quarantine.replace(get_quarantined_trips(bronze))])
