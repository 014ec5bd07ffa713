"""Challengers to the baseline fare model. Each uses all clean trips rather than a sample."""

from pyspark.sql import DataFrame

from farehouse.functions.wall_clock import date_of
from farehouse.operators.effects_regression import fit_effects
from farehouse.operators.joins import null_safe_join, join_lookup
from farehouse.operators.regression import Regression, solve_groups
from farehouse.operators.robust_regression import least_absolute_fit, trimmed_fits
from farehouse.operators.scratch import cached, materialize, create_small_df
from farehouse.operators.segmented_regression import Segmentation, fit_segmented
from farehouse.plans.fares.model import (
    FARE_REGRESSION,
    MODEL_COLUMNS,
    UNPACKED_PARAMETERS,
)
from farehouse.schemas import PICKUP
from farehouse.tables import PARAMETER_COLUMNS

# Hold out whole days so that same-day traffic conditions don't leak from training into testing.
IS_TEST_DAY = f"(day({date_of(PICKUP)}) % 5 = 0)"

METERED_FARE_REGRESSION = Regression(
    ("trip_distance", "passenger_count", "trip_duration_minutes"), FARE_REGRESSION.label
)
CATEGORICAL_FEATURES = (
    "pickup_hour",
    "pickup_day_of_week",
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
)

# Band boundaries in mph. Meters charge by time in slow traffic and by distance otherwise.
SPEED_BANDS = (6, 9, 12, 18)
TARIFF_SPEED_SEGMENTATION = Segmentation(
    category="rate_code_id",
    band=" + ".join(
        f"int(60 * trip_distance >= {speed} * trip_duration_minutes)"
        for speed in SPEED_BANDS
    ),
    band_count=len(SPEED_BANDS) + 1,
)

_FIT_COLUMNS = {"training_rows": "bigint"} | PARAMETER_COLUMNS
_SCORE_COLUMNS = {"mae": "double", "r2_score": "double"}


def fit_all(trips: DataFrame) -> DataFrame:
    """Fit and evaluate the linear model on all trips. Return one row, or none for empty input."""
    rows = []
    parameters = FARE_REGRESSION.fit(trips)
    if parameters is not None:
        [score] = FARE_REGRESSION.scores(
            trips, FARE_REGRESSION.residual(parameters)
        ).collect()
        rows.append((score.row_count, *parameters, score.mae, score.r2_score))
    return create_small_df(trips.sparkSession, rows, _FIT_COLUMNS | _SCORE_COLUMNS)


def fit_per_zone(trips: DataFrame, min_rows: int = 50) -> DataFrame:
    """Fit a linear model per pickup zone. Zones with fewer than ``min_rows`` trips get nulls.

    Only aggregated moments and error sums are shuffled by zone, never the trips themselves.
    """
    zone_keys = ["pu_location_id"]
    fits = materialize(
        solve_groups(FARE_REGRESSION.moments(trips, zone_keys), min_rows), "zone-fits"
    )
    scores = FARE_REGRESSION.scores(
        join_lookup(trips, fits, zone_keys),
        FARE_REGRESSION.residual("parameters"),
        zone_keys,
    )
    return null_safe_join(fits, scores, zone_keys).selectExpr(
        *zone_keys, "training_rows", *UNPACKED_PARAMETERS, *_SCORE_COLUMNS
    )


def fit_least_absolute(trips: DataFrame) -> DataFrame:
    """Fit a least absolute deviations (LAD) model, which is less sensitive to outlier fares."""
    with cached(trips.selectExpr(*MODEL_COLUMNS)) as train_df:
        fit = least_absolute_fit(train_df, FARE_REGRESSION)
    return create_small_df(
        trips.sparkSession,
        [(fit.row_count, *fit.parameters, fit.mae, fit.iterations)] if fit else [],
        _FIT_COLUMNS | {"mae": "double", "rounds": "bigint"},
    )


def refit_without_outliers(trips: DataFrame, num_refits: int = 5) -> DataFrame:
    """Refit iteratively, excluding trips whose absolute residual exceeds three times the RMSE."""
    with cached(trips.selectExpr(*MODEL_COLUMNS)) as train_df:
        fits = list(
            trimmed_fits(train_df, FARE_REGRESSION, num_refits, spread=3, floor=0.01)
        )
    return create_small_df(
        trips.sparkSession,
        (
            (iteration, fit.row_count, *fit.parameters, fit.rmse)
            for iteration, fit in enumerate(fits)
        ),
        {"round_number": "bigint"} | _FIT_COLUMNS | {"rmse": "double"},
    )


def score_categorical(trips: DataFrame) -> DataFrame:
    """Fit fixed effects for hour, weekday, rate code and zone, and return train and test scores.

    The result is empty if either split has no trips.
    """
    schema = {"split_name": "string", "row_count": "bigint"} | _SCORE_COLUMNS
    score_rows = []
    model = fit_effects(
        trips.filter(f"NOT {IS_TEST_DAY}"),
        METERED_FARE_REGRESSION,
        CATEGORICAL_FEATURES,
    )
    if model is not None:
        split_expr = f"if({IS_TEST_DAY}, 'test', 'train') AS split_name"
        scores = FARE_REGRESSION.scores(
            model.with_residual(trips, "residual"), "residual", [split_expr]
        )
        score_rows = scores.selectExpr(*schema).collect()
    return create_small_df(
        trips.sparkSession, score_rows if len(score_rows) == 2 else [], schema
    )


def predict_piecewise(trips: DataFrame) -> DataFrame:
    """Fit a piecewise linear model by tariff and speed band, and predict fares on the test days.

    Flat and negotiated fares get their own segments so they don't bias the fit for metered fares.
    """
    test_df = trips.filter(IS_TEST_DAY).selectExpr(
        PICKUP, *FARE_REGRESSION.features, "rate_code_id", "fare_amount AS actual_fare"
    )
    model = fit_segmented(
        trips.filter(f"NOT {IS_TEST_DAY}"), FARE_REGRESSION, TARIFF_SPEED_SEGMENTATION
    )
    if model is None:
        return test_df.filter("false").selectExpr("*", "double(NULL) AS predicted_fare")
    return model.predict(test_df, "predicted_fare")
