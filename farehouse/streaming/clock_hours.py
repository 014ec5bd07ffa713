"""Trip counts and revenue in hourly windows, each closing a set number of days after it ends.

A trip is late if it was *loaded* after its pickup window closed. Lateness depends only on the row
itself, so it is unaffected by arrival order or by incorrect timestamps on other trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.wall_clock import hour_start
from farehouse.operators.grouping import aggregate
from farehouse.plans.silver.clean import clean_trips
from farehouse.schemas import PICKUP
from farehouse.streaming.sinks import StreamRunner, SinkTarget
from farehouse.tables import CLOCK_HOUR_METRICS, LATE_TRIPS

ALLOWED_LATENESS_DAYS = 14


def start_clock_hour_metrics(
    runner: StreamRunner,
    bronze: DataFrame,
    allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Maintain hourly metrics. Late trips are counted but excluded from fare and revenue."""
    hourly_metrics = aggregate(
        _flag_late_trips(bronze, allowed_lateness_days),
        ["hour_start"],
        "count_if(NOT is_late) AS on_time_trips",
        "count_if(is_late) AS late_trips",
        "avg(fare_amount) FILTER (WHERE NOT is_late) AS avg_fare",
        "sum(total_amount) FILTER (WHERE NOT is_late) AS total_revenue",
    )
    return runner.keep_current(
        "clock_hours", hourly_metrics, runner.lake[CLOCK_HOUR_METRICS].replace
    )


def start_late_trips(
    runner: StreamRunner,
    bronze: DataFrame,
    allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Append late-arriving trips to a side table."""
    late_trips = _flag_late_trips(bronze, allowed_lateness_days).filter("is_late")
    return runner.append("late_trips", late_trips, SinkTarget(LATE_TRIPS))


def _flag_late_trips(bronze: DataFrame, allowed_lateness_days: int) -> DataFrame:
    cutoff_expr = f"hour_start + INTERVAL '{24 * allowed_lateness_days + 1}' HOUR"
    trips = clean_trips(bronze).selectExpr("*", f"{hour_start(PICKUP)} AS hour_start")
    return trips.selectExpr("*", f"load_timestamp > {cutoff_expr} AS is_late")
