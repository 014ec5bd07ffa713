"""DuckDB SQL equivalents of the dashboard queries, run against the exported tables."""

from farehouse.plans.fares.sql import WITH_PREDICTED
from farehouse.plans.gold.sql import WITH_METRICS

CHART_POINTS = f"""{WITH_METRICS},
charts(metric_table, chart, series) AS (VALUES
    ('hourly', 'trips_by_hour', 'total_trips'),
    ('hourly', 'fare_tip_by_hour', 'avg_fare'),
    ('hourly', 'fare_tip_by_hour', 'avg_tip'),
    ('daily', 'by_day', 'total_trips'),
    ('daily', 'by_day', 'avg_fare'),
    ('payment', 'by_payment', 'total_trips')
)
SELECT chart, series, group_key,
    if(metric_table = 'hourly', group_key::VARCHAR, group_name) AS label,
    CASE series WHEN 'avg_fare' THEN avg_fare WHEN 'avg_tip' THEN avg_tip ELSE total_trips END
        AS value
FROM metrics JOIN charts USING (metric_table)
"""

KPIS = f"""{WITH_METRICS},
figures AS (
    SELECT coalesce(sum(total_trips), 0)::BIGINT AS trips,
        avg(round(avg_fare * 100)) AS fare_cents,
        round(coalesce(sum(total_revenue) FILTER (NOT isnan(total_revenue)), 0), 2) AS revenue
    FROM metrics WHERE metric_table = 'hourly'
)
SELECT trips AS total_trips, fare_cents / 100 AS avg_fare, revenue AS total_revenue,
    printf('%,d', trips) AS total_trips_text,
    printf('$%.2f', round_even(fare_cents, 0) / 100) AS avg_fare_text,
    if(isfinite(revenue), printf('$%,d', round_even(revenue, 0)::BIGINT), NULL)
        AS total_revenue_text
FROM figures
"""

FARE_DENSITY = f"""{WITH_PREDICTED}
SELECT floor(fare_amount)::BIGINT AS actual_dollar, floor(prediction)::BIGINT AS predicted_dollar,
    count(*) AS trips, count(*) / (SELECT count(*) FROM clean) AS trip_share
FROM predicted GROUP BY actual_dollar, predicted_dollar
"""
