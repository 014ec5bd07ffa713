"""The training job: sample, split, fit, evaluate, and store the predictions and the metrics."""

import json
import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from farehouse.operators.sampling import exact_sample, exact_split
from farehouse.operators.scratch import create_small_df
from farehouse.plans.fares.model import (
    FARE_REGRESSION,
    FEATURE_NAMES,
    MODEL_COLUMNS,
    with_prediction,
    with_rounded_fares,
)
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import (
    MODEL_METRICS,
    PARAMETER_COLUMNS,
    SILVER_TRIPS,
    TAXI_PREDICTIONS,
)

log = logging.getLogger(__name__)

# Saved model name and training settings.
MODEL_NAME = "LinearRegression_FarePrediction"
SAMPLE_SIZE = 100_000
TEST_FRACTION = 0.2
SEED = 42


@dataclass(frozen=True)
class Score:
    row_count: int
    mae: float
    r2_score: float | None


@dataclass(frozen=True)
class HeldOutFit:
    """Fitted parameters, train and test scores, and the held-out test rows."""

    parameters: np.ndarray
    train: Score
    test: Score
    test_rows: DataFrame


def get_training_sample(
    trips: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    total: int | None = None,
) -> DataFrame:
    """Return the model columns of the same sample that training uses, including both splits."""
    return exact_sample(trips.selectExpr(*MODEL_COLUMNS), sample_size, seed, total)


def fit_held_out(
    trips: DataFrame, sample_size: int | None, seed: int = SEED
) -> HeldOutFit | None:
    """Split a sample of trips, fit on the training split and evaluate on both splits.

    Uses all trips if ``sample_size`` is None. Returns None if there are fewer than two trips.
    """
    split_df = exact_split(
        trips.selectExpr(*MODEL_COLUMNS), TEST_FRACTION, seed, sample_size
    )
    parameters = FARE_REGRESSION.fit(split_df.filter("split_name = 'train'"))
    if parameters is None:
        return None
    score_rows = FARE_REGRESSION.scores(
        split_df, FARE_REGRESSION.residual(parameters), ["split_name"]
    ).collect()
    scores = {
        row.split_name: Score(row.row_count, row.mae, row.r2_score)
        for row in score_rows
    }
    log.info("fare model: training %s, test %s", scores["train"], scores["test"])
    return HeldOutFit(
        parameters, **scores, test_rows=split_df.filter("split_name = 'test'")
    )


def train_fare_model(
    lake: Lakehouse,
    trips: DataFrame | None = None,
    sample_size: int | None = SAMPLE_SIZE,
    seed: int = SEED,
    label: str = "full",
) -> HeldOutFit | None:
    """Train on clean trips (the silver table by default) and overwrite both output tables.

    The predictions table holds the scored test rows. The metrics table holds one row with the test
    scores and model parameters. Both are left empty if there are fewer than two trips.
    """
    trips = lake[SILVER_TRIPS].read() if trips is None else trips
    fit = fit_held_out(trips, sample_size, seed)
    if fit is None:
        predictions = create_small_df(lake.spark, [], TAXI_PREDICTIONS.columns)
        metrics = []
    else:
        predictions = with_rounded_fares(with_prediction(fit.test_rows, fit.parameters))
        metrics = [_build_metrics_row(fit)]
    lake[TAXI_PREDICTIONS].replace(predictions, label)
    lake[MODEL_METRICS].replace(
        create_small_df(lake.spark, metrics, MODEL_METRICS.columns), label
    )
    log.info(
        "%s holds %d predictions", TAXI_PREDICTIONS, fit.test.row_count if fit else 0
    )
    return fit


def read_trained_models(lake: Lakehouse) -> DataFrame:
    """Read the metrics table as saved models. ``model_id`` increases with each training run."""
    table = lake[MODEL_METRICS]
    return table.read().selectExpr(
        f"{table.required_writes()[-1].number}L AS model_id", "*"
    )


def build_train_test_report(trips: DataFrame, seed: int = SEED) -> DataFrame:
    """Split all trips and report train and test scores. A large gap indicates overfitting."""
    fit = fit_held_out(trips, sample_size=None, seed=seed)
    scores = {"train": fit.train, "test": fit.test} if fit else {}
    schema = {
        "split_name": "string",
        "row_count": "bigint",
        "mae": "double",
        "r2_score": "double",
    }
    return create_small_df(
        trips.sparkSession,
        (
            (name, s.row_count, s.mae, s.r2_score, *fit.parameters)
            for name, s in scores.items()
        ),
        schema | PARAMETER_COLUMNS,
    )


def _build_metrics_row(fit: HeldOutFit) -> tuple:
    intercept, *coefficients = (round(value, 4) for value in fit.parameters.tolist())
    return (
        MODEL_NAME,
        round(fit.test.mae, 4),
        None if fit.test.r2_score is None else round(fit.test.r2_score, 4),
        json.dumps(FEATURE_NAMES),
        intercept,
        json.dumps(dict(zip(FEATURE_NAMES, coefficients))),
        fit.train.row_count,
        fit.test.row_count,
    )
