"""DuckDB SQL equivalents of the multi-layer queries, run against the exported tables."""

from farehouse.plans.bronze.sql import IS_SELECTED_FILE, WITH_LOADED
from farehouse.plans.gold.sql import METRICS, WITH_METRICS
from farehouse.plans.silver.sql import CLEAN, IS_LATEST_LOAD

# CTEs for every layer, starting from the staged rows.
WITH_ALL_LAYERS = f"{WITH_LOADED}, {CLEAN}, {METRICS}"

_SELECT_PUBLISHED_METRICS = """
SELECT * REPLACE (
    if(metric_table = 'payment', NULL, avg_distance) AS avg_distance,
    if(metric_table = 'daily', NULL, avg_tip) AS avg_tip,
    if(metric_table = 'hourly', avg_duration_minutes, NULL) AS avg_duration_minutes,
    if(metric_table = 'daily', avg_total_amount, NULL) AS avg_total_amount
)
FROM metrics
"""

ALL_METRICS = WITH_METRICS + _SELECT_PUBLISHED_METRICS

ALL_STAGED_METRICS = WITH_ALL_LAYERS + _SELECT_PUBLISHED_METRICS

STAGED_HOURLY_METRICS = f"""{WITH_ALL_LAYERS}
SELECT group_key AS pickup_hour, total_trips, avg_fare, avg_distance, avg_tip,
    avg_duration_minutes, total_revenue
FROM metrics WHERE metric_table = 'hourly' ORDER BY group_key
"""

LAYER_RECONCILIATION = f"""{WITH_ALL_LAYERS},
entries(layer, trips, amount) AS (
    SELECT 'staged', 1, totalamount FROM staged_trips
    UNION ALL SELECT 'not_selected', 1, totalamount FROM staged_trips WHERE NOT {IS_SELECTED_FILE}
    UNION ALL SELECT 'rejected', 1, totalamount
        FROM chosen SEMI JOIN bad USING (file_path, file_row)
    UNION ALL SELECT 'bronze', 1, total_amount FROM bronze
    UNION ALL SELECT 'filtered', 1, total_amount
        FROM bronze ANTI JOIN clean USING (file_path, file_row)
    UNION ALL SELECT 'silver', 1, total_amount FROM clean
    UNION ALL SELECT 'gold_' || metric_table, total_trips, total_revenue FROM metrics
    UNION ALL SELECT unnest([
        'staged', 'not_selected', 'rejected', 'bronze', 'filtered', 'silver',
        'gold_hourly', 'gold_daily', 'gold_payment'
    ]), 0, 0
)
SELECT layer, sum(trips)::BIGINT AS trips, sum(amount) FILTER (isfinite(amount)) AS amount
FROM entries GROUP BY layer
"""

RETRACTED_AND_REMAINING = f"""
WITH superseded AS (
    SELECT load_id FROM file_loads a WHERE EXISTS (
        FROM file_loads b WHERE b.file_path = a.file_path AND b.outcome = 'LOADED'
            AND (b.attempted_at, b.load_id) > (a.attempted_at, a.load_id)
    )
),
bronze AS (SELECT *, load_id NOT IN (FROM superseded) AS stays FROM loaded_trips),
{CLEAN},
members(table_name, group_key, stays, fare, total) AS (
    SELECT 'bronze', NULL, stays, NULL, NULL FROM bronze
    UNION ALL
    SELECT unnest(['silver', 'hourly', 'daily', 'payment']),
        unnest([NULL, pickup_hour, pickup_day_of_week, payment_type]),
        stays, fare_amount, total_amount
    FROM clean
)
SELECT table_name, group_key,
    count(*) FILTER (NOT stays) AS trips_removed,
    count(*) FILTER (stays) AS total_trips,
    round(avg(fare) FILTER (stays) + 5e-10, 2) AS avg_fare,
    round(sum(total) FILTER (stays), 2) AS total_revenue
FROM members GROUP BY ALL HAVING total_trips > 0
"""

ROWS_BY_PHASE = f"""
WITH phases(phase) AS (VALUES ('built'), ('updated')),
bronze AS (FROM bronze_trips, phases WHERE phase = 'updated' OR NOT {IS_LATEST_LOAD}),
{CLEAN},
members(phase, table_name, group_key) AS (
    SELECT phase, 'bronze', NULL FROM bronze
    UNION ALL
    SELECT phase,
        unnest(['silver', 'hourly_trip_metrics', 'daily_trip_metrics', 'payment_type_metrics']),
        unnest([NULL, [pickup_hour], [pickup_day_of_week], [payment_type]])
    FROM clean
)
SELECT phase, table_name,
    if(table_name IN ('bronze', 'silver'), count(*), count(DISTINCT group_key)) AS row_count,
    count(*) AS trips
FROM members GROUP BY phase, table_name
"""
