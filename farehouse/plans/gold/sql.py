"""DuckDB SQL equivalents of the gold queries, run against the exported tables."""

from farehouse.plans.silver.sql import IS_LATEST_LOAD, WITH_CLEAN


def _round_to_cents_sql(expr: str) -> str:
    """Return SQL that rounds to cents, half away from zero, tolerating floating-point error."""
    return f"round({expr} + sign({expr}) * 5e-10, 2)"


# CTEs for the union of the three metric tables. Requires a relation named clean.
METRICS = f"""memberships AS (
    SELECT *,
        unnest(['hourly', 'daily', 'payment']) AS metric_table,
        unnest([pickup_hour, pickup_day_of_week, payment_type]) AS group_key,
        unnest([NULL, dayname(tpep_pickup_datetime), MAP {{
            1: 'Credit Card', 2: 'Cash', 3: 'No Charge', 4: 'Dispute', 5: 'Unknown', 6: 'Voided'
        }}[try_cast(payment_type AS INTEGER)]]) AS group_name
    FROM clean
),
metrics AS (
    SELECT metric_table, group_key, group_name, total_trips, {_round_to_cents_sql("COLUMNS('avg_|revenue')")}
    FROM (
        SELECT metric_table, group_key, group_name,
            count(*) AS total_trips,
            avg(fare_amount) AS avg_fare,
            avg(trip_distance) AS avg_distance,
            avg(tip_amount) AS avg_tip,
            avg(trip_duration_minutes) AS avg_duration_minutes,
            avg(total_amount) AS avg_total_amount,
            sum(total_amount) AS total_revenue
        FROM memberships GROUP BY ALL
    )
)"""

WITH_METRICS = f"{WITH_CLEAN}, {METRICS}"

HOURLY_METRICS = f"""{WITH_METRICS}
SELECT group_key AS pickup_hour, total_trips, avg_fare, avg_distance, avg_tip,
    avg_duration_minutes, total_revenue
FROM metrics WHERE metric_table = 'hourly' ORDER BY group_key
"""

DAILY_METRICS = f"""{WITH_METRICS}
SELECT group_key AS pickup_day_of_week, group_name AS day_name, total_trips, avg_fare,
    avg_distance, avg_total_amount, total_revenue
FROM metrics WHERE metric_table = 'daily' ORDER BY group_key
"""

PAYMENT_METRICS = f"""{WITH_METRICS}
SELECT group_key AS payment_type, group_name AS payment_type_name, total_trips, avg_fare,
    avg_tip, total_revenue
FROM metrics WHERE metric_table = 'payment' ORDER BY total_trips DESC, group_key NULLS FIRST
"""

MERGED_METRICS = f"""{WITH_METRICS}
SELECT metric_table, group_key, total_trips,
    (
        SELECT count(*) FROM memberships t
        WHERE t.metric_table = m.metric_table AND t.group_key IS NOT DISTINCT FROM m.group_key
            AND {IS_LATEST_LOAD}
    ) AS trips_added,
    avg_fare, total_revenue
FROM metrics m
"""

_UNROUNDED_METRICS = """count(*) AS total_trips,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance,
    avg(tip_amount) AS avg_tip,
    avg(trip_duration_minutes) AS avg_duration_minutes,
    sum(total_amount) AS total_revenue"""

DATE_METRICS = f"""{WITH_CLEAN}
SELECT * EXCLUDE (avg_tip, avg_duration_minutes) FROM (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, {_UNROUNDED_METRICS},
        bool_or({IS_LATEST_LOAD}) AS refreshed
    FROM clean GROUP BY pickup_date
)
"""

ZONE_METRICS = f"""{WITH_CLEAN}
SELECT pu_location_id, {_UNROUNDED_METRICS},
    count(*) / (SELECT count(*) FROM clean) AS trip_share,
    (
        SELECT pickup_hour FROM clean t WHERE t.pu_location_id IS NOT DISTINCT FROM z.pu_location_id
        GROUP BY pickup_hour ORDER BY count(*) DESC, pickup_hour LIMIT 1
    ) AS busiest_hour
FROM clean z GROUP BY pu_location_id
"""

TOP_ROUTES = f"""{WITH_CLEAN},
routes AS (
    SELECT pu_location_id, do_location_id, {_UNROUNDED_METRICS} FROM clean
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY ALL
)
SELECT pu_location_id, do_location_id,
    row_number() OVER (PARTITION BY pu_location_id ORDER BY total_trips DESC, do_location_id)
        AS route_rank,
    total_trips, avg_fare, avg_duration_minutes, total_revenue
FROM routes QUALIFY route_rank <= 10
"""

METRICS_CUBE = f"""{WITH_CLEAN}
SELECT ['hour+day+payment', 'hour+day', 'hour+payment', 'hour', 'day+payment', 'day', 'payment',
        'all'][1 + grouping(pickup_hour, pickup_day_of_week, payment_type)] AS grouped_by,
    pickup_hour, pickup_day_of_week, payment_type, {_UNROUNDED_METRICS}
FROM clean GROUP BY CUBE (pickup_hour, pickup_day_of_week, payment_type) HAVING count(*) > 0
"""

REVENUE_COMPONENTS = f"""{WITH_CLEAN},
sums AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, payment_type,
        count(*) AS total_trips,
        sum(coalesce(fare_amount, 0)) AS fares,
        sum(coalesce(extra, 0)) AS extras,
        sum(coalesce(mta_tax, 0)) AS taxes,
        sum(coalesce(tip_amount, 0)) AS tips,
        sum(coalesce(tolls_amount, 0)) AS tolls,
        sum(coalesce(improvement_surcharge, 0)) AS surcharges,
        sum(coalesce(total_amount, 0)) AS total_revenue,
        total_revenue - (fares + extras + taxes + tips + tolls + surcharges) AS unexplained
    FROM clean GROUP BY pickup_month, payment_type
)
SELECT pickup_month, payment_type, total_trips,
    {_round_to_cents_sql("COLUMNS(* EXCLUDE (pickup_month, payment_type, total_trips))")}
FROM sums
"""

BUSIEST_ROUTES = f"""{WITH_CLEAN},
routed AS (FROM clean WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL)
SELECT pu_location_id, do_location_id, count(*) AS estimated_trips
FROM routed GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM routed)
"""
