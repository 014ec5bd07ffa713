"""Validation and feature analysis for the linear fare model, using all clean trips.

Each report scans the trips twice, regardless of how many models it fits: once to compute the moments
used for all fits, and once to evaluate the models.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farehouse.functions.wall_clock import date_of, month_start
from farehouse.operators.normal_equations import solve, squared_error
from farehouse.operators.profiling import pairwise_correlations
from farehouse.operators.scratch import create_small_df
from farehouse.plans.fares.model import FARE_REGRESSION, MODEL_COLUMNS
from farehouse.schemas import PICKUP

# Relative tolerance for a tie with the minimum squared error. Ties are broken by feature order.
_TIE_TOLERANCE = 1e-9


def compute_feature_correlations(trips: DataFrame) -> DataFrame:
    """Compute pairwise covariance and correlation for the features and the fare."""
    return pairwise_correlations(trips, MODEL_COLUMNS).withColumnRenamed(
        "row_count", "trips"
    )


def cross_validate(trips: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation, assigning folds by day of year modulo ``num_folds``."""
    trips = trips.selectExpr(
        "*", f"bigint(dayofyear({date_of(PICKUP)}) % {num_folds}) AS fold"
    )
    moments = _compute_moments_by_period(trips, "fold")
    out_of_fold_moments = {
        fold: [moments[other] for other in moments if other != fold] for fold in moments
    }
    training_moments = {
        fold: sum(partials)
        for fold, partials in out_of_fold_moments.items()
        if partials
    }
    return _score_held_out(trips, "fold", training_moments)


def run_monthly_backtest(trips: DataFrame, min_training_rows: int = 1_000) -> DataFrame:
    """Run an expanding-window backtest by pickup month.

    Months with fewer than ``min_training_rows`` earlier trips are skipped.
    """
    trips = trips.selectExpr("*", f"{month_start(PICKUP)} AS pickup_month")
    moments = _compute_moments_by_period(trips, "pickup_month")
    months = sorted(moments)
    prior_moments = zip(
        months[1:], np.cumsum([moments[month] for month in months], axis=0)
    )
    training_moments = {
        month: sums for month, sums in prior_moments if sums[0] >= min_training_rows
    }
    return _score_held_out(trips, "pickup_month", training_moments)


def run_forward_selection(trips: DataFrame) -> DataFrame:
    """Add features one at a time, greedily choosing the one that most reduces squared error."""
    schema = {
        "step_number": "bigint",
        "feature": "string",
        "mae": "double",
        "r2_score": "double",
    }
    moments = FARE_REGRESSION.total_moments(trips)
    if moments is None:
        return create_small_df(trips.sparkSession, [], schema)

    selected, fits = [], []
    while remaining := [
        index for index in range(len(FARE_REGRESSION.features)) if index not in selected
    ]:
        errors = [
            squared_error(moments, solve(moments, [*selected, index]))
            for index in remaining
        ]
        selected.append(
            next(
                i
                for i, e in zip(remaining, errors)
                if e <= min(errors) * (1 + _TIE_TOLERANCE)
            )
        )
        fits.append(solve(moments, selected))

    residuals = [FARE_REGRESSION.residual(fit) for fit in fits]
    [scores] = trips.selectExpr(
        *(
            f"struct({FARE_REGRESSION.mae(r)} AS mae, {FARE_REGRESSION.r2_score(r)} AS r2_score)"
            for r in residuals
        )
    ).collect()
    steps = []
    for step, (index, score) in enumerate(zip(selected, scores), start=1):
        # Use the running maximum, as rounding error can lower R-squared for a redundant feature.
        r2_score = (
            None if score.r2_score is None else max(s.r2_score for s in scores[:step])
        )
        steps.append((step, FARE_REGRESSION.features[index], score.mae, r2_score))
    return create_small_df(trips.sparkSession, steps, schema)


def _compute_moments_by_period(
    trips: DataFrame, period_column: str
) -> dict[object, np.ndarray]:
    """Collect moments per fold or month. Result size is bounded by period count, not trip count."""
    return {
        key: np.array(sums)
        for key, sums in FARE_REGRESSION.moments(trips, [period_column]).collect()
    }


def _score_held_out(
    trips: DataFrame, period_column: str, training_moments: dict[object, np.ndarray]
) -> DataFrame:
    """Fit a model from each period's training moments and evaluate it on that period's trips."""
    fits = create_small_df(
        trips.sparkSession,
        (
            (key, int(sums[0]), solve(sums).tolist())
            for key, sums in training_moments.items()
        ),
        {
            period_column: dict(trips.dtypes)[period_column],
            "training_rows": "bigint",
            "fit": "array<double>",
        },
    )
    test_df = trips.join(broadcast(fits), period_column)
    scores = FARE_REGRESSION.scores(
        test_df, FARE_REGRESSION.residual("fit"), [period_column, "training_rows"]
    )
    return scores.selectExpr(
        period_column, "training_rows", "row_count AS test_rows", "mae", "r2_score"
    )
