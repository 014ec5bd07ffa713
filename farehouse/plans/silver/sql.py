"""DuckDB SQL equivalents of the silver queries, run against the exported tables."""

DURATION = "date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)"

# CTE that selects the clean trips from a relation named bronze.
CLEAN = f"""clean AS (
    SELECT *,
        hour(tpep_pickup_datetime) AS pickup_hour,
        dayofweek(tpep_pickup_datetime) AS pickup_day_of_week,
        {DURATION} AS trip_duration_minutes
    FROM bronze
    WHERE isfinite(fare_amount) AND 0 < fare_amount AND fare_amount < 500
        AND isfinite(trip_distance) AND 0 < trip_distance AND trip_distance < 100
        AND passenger_count BETWEEN 1 AND 6
        AND trip_duration_minutes BETWEEN 1 AND 240
)"""

WITH_CLEAN = f"WITH bronze AS (FROM bronze_trips), {CLEAN}"

IS_LATEST_LOAD = "load_timestamp = (SELECT max(load_timestamp) FROM bronze_trips)"

WITH_RULE_RESULTS = f"""
WITH verdicts AS (
    SELECT *, [
        {{'name': 'fare', 'ok': 0 < fare_amount AND fare_amount < 500, 'gap': fare_amount IS NULL}},
        {{'name': 'distance', 'ok': 0 < trip_distance AND trip_distance < 100,
            'gap': trip_distance IS NULL}},
        {{'name': 'passengers', 'ok': passenger_count BETWEEN 1 AND 6,
            'gap': passenger_count IS NULL}},
        {{'name': 'time_order', 'ok': tpep_pickup_datetime < tpep_dropoff_datetime,
            'gap': {DURATION} IS NULL}},
        {{'name': 'duration', 'ok': {DURATION} BETWEEN 1 AND 240, 'gap': {DURATION} IS NULL}}
    ] AS rules,
    [rule.name FOR rule IN rules IF rule.ok IS NOT TRUE] AS failed
    FROM bronze_trips
)"""

CLEAN_TRIPS = f"{WITH_CLEAN} SELECT * EXCLUDE (load_timestamp) FROM clean"

QUARANTINED_TRIPS = f"""{WITH_RULE_RESULTS}
SELECT * EXCLUDE (rules, failed), array_to_string(failed, ',') AS failed_rules
FROM verdicts WHERE len(failed) > 0
"""

RULE_REPORT = f"""{WITH_RULE_RESULTS},
checks AS (SELECT failed, unnest(rules, recursive := true) FROM verdicts),
names AS (SELECT unnest(['fare', 'distance', 'passengers', 'time_order', 'duration']) AS name)
SELECT name AS rule_name,
    count(*) FILTER (list_contains(failed, name)) AS failed_rows,
    count(*) FILTER (gap) AS null_rows,
    count(*) FILTER (failed = [name]) AS only_rule_rows,
    count(*) FILTER (failed[1] = name) AS first_rule_rows,
    failed_rows / nullif(count(failed), 0) AS failed_share
FROM names LEFT JOIN checks USING (name) GROUP BY name
"""

YIELD_BY_LOAD = f"""{WITH_RULE_RESULTS}
SELECT load_timestamp, vendor_id,
    count(*) AS bronze_rows,
    count(*) FILTER (len(failed) = 0) AS silver_rows,
    (bronze_rows - silver_rows) / bronze_rows AS dropped_share
FROM verdicts GROUP BY load_timestamp, vendor_id
"""

_REFUND_JOIN_KEYS = "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id"

REFUNDED_REVENUE = f"""{WITH_CLEAN}
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    count(*) AS refunded_trips, round(sum(total_amount), 2) AS refunded_revenue
FROM (
    SELECT {_REFUND_JOIN_KEYS}, fare_amount, total_amount FROM clean
    INTERSECT ALL
    SELECT {_REFUND_JOIN_KEYS}, -fare_amount, -total_amount FROM bronze
)
GROUP BY pickup_month
"""

GROWTH_BY_MONTH = f"""{WITH_CLEAN}
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
    count(*) FILTER (NOT {IS_LATEST_LOAD}) AS rows_before,
    count(*) FILTER ({IS_LATEST_LOAD}) AS rows_added,
    count(*) AS rows_after
FROM clean GROUP BY pickup_month
"""
