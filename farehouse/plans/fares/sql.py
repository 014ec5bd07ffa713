"""DuckDB SQL over the exported tables for the fare queries that need no model fitting."""

from itertools import combinations

from farehouse.plans.silver.sql import WITH_CLEAN
from farehouse.schemas import FEATURE_COLUMNS

_PREDICTION = "intercept" + "".join(
    f" + coalesce((coefficients ->> '{name.upper()}')::DOUBLE, 0) * {name}"
    for name in FEATURE_COLUMNS
)

_SCORES = """avg(abs(error)) AS mae,
    if(min(fare_amount) < max(fare_amount), 1 - avg(error * error) / var_pop(fare_amount), NULL)
        AS r2_score"""

# CTEs that score each clean trip with every saved model, then filter to the latest model.
WITH_PREDICTED = f"""{WITH_CLEAN},
every_model AS (
    SELECT *, {_PREDICTION} AS prediction, fare_amount - prediction AS error
    FROM (SELECT *, unnest((SELECT list(m) FROM fare_models m), recursive := true) FROM clean)
),
predicted AS (FROM every_model WHERE model_id = (SELECT max(model_id) FROM fare_models))"""

SCORED_TRIPS = f"""{WITH_PREDICTED}
SELECT model_id, tpep_pickup_datetime, {", ".join(FEATURE_COLUMNS)},
    fare_amount AS actual_fare,
    round_even(prediction * 100, 0) / 100 AS predicted_fare,
    round_even((fare_amount - predicted_fare) * 100, 0) / 100 AS residual
FROM predicted
"""

MODEL_COMPARISON = f"""{WITH_PREDICTED}
SELECT *, row_number() OVER (ORDER BY mae, model_id) AS mae_rank
FROM (SELECT model_id, model_name, count(*) AS trips, {_SCORES} FROM every_model GROUP BY ALL)
"""

ERROR_BY_SEGMENT = f"""{WITH_PREDICTED}
SELECT segment, segment_value, count(*) AS trips, avg(error) AS mean_residual, {_SCORES}
FROM predicted UNPIVOT INCLUDE NULLS (
    segment_value FOR segment IN (pickup_hour, payment_type, rate_code_id, pu_location_id)
)
GROUP BY ALL
"""

LARGEST_RESIDUALS = f"""{WITH_PREDICTED}
SELECT pu_location_id,
    row_number() OVER (
        PARTITION BY pu_location_id
        ORDER BY abs(error) DESC, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
            passenger_count, fare_amount
    ) AS residual_rank,
    tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, passenger_count, fare_amount,
    error AS residual
FROM predicted QUALIFY residual_rank <= 20
"""

FEATURE_CORRELATIONS = WITH_CLEAN + " UNION ALL ".join(f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS trips,
        covar_samp({a}, {b}) AS covariance,
        if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS correlation
    FROM clean
    """ for a, b in combinations([*FEATURE_COLUMNS, "fare_amount"], 2))
