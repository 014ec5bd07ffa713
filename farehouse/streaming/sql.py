"""Reference DuckDB SQL over the exported tables for the final output of each stream."""

from farehouse.plans.fares.sql import WITH_PREDICTED
from farehouse.plans.medallion.sql import WITH_ALL_LAYERS
from farehouse.plans.silver.sql import WITH_CLEAN

STAGED_METRICS = f"""{WITH_ALL_LAYERS}
SELECT metric_table, group_key, total_trips, avg_fare, total_revenue FROM metrics
"""

CLOCK_HOUR_METRICS = f"""{WITH_CLEAN},
timed AS (
    SELECT *, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        load_timestamp > hour_start + INTERVAL 1 HOUR + INTERVAL 14 DAY AS is_late
    FROM clean
)
SELECT hour_start,
    count(*) FILTER (NOT is_late) AS on_time_trips,
    count(*) FILTER (is_late) AS late_trips,
    avg(fare_amount) FILTER (NOT is_late) AS avg_fare,
    sum(total_amount) FILTER (NOT is_late) AS total_revenue
FROM timed GROUP BY hour_start
"""

DISTINCT_TRIPS = "SELECT DISTINCT * EXCLUDE (load_timestamp) FROM bronze_trips"

FARE_ERROR_WINDOWS = f"""{WITH_PREDICTED}
SELECT window_start, count(*) AS trips, avg(abs(error)) AS mae, avg(error) AS mean_residual
FROM (
    SELECT error, tpep_pickup_datetime::DATE - unnest(range(7))::INTEGER AS window_start
    FROM predicted
)
GROUP BY window_start
"""
