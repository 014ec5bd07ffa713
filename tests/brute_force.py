"""In-memory NumPy reference implementations of the model fits."""

import numpy as np
import pandas as pd

from farehouse.plans.silver.sql import WITH_CLEAN
from farehouse.schemas import FEATURE_COLUMNS
from tests.compare import run_sql

FEATURES = list(FEATURE_COLUMNS)


def load_clean_trips(data_dir) -> pd.DataFrame:
    """Load the clean trips with DuckDB, preserving nullable codes as exact integers."""
    return run_sql(data_dir, f"{WITH_CLEAN} FROM clean").to_pandas(
        integer_object_nulls=True
    )


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the intercept followed by the minimum-norm least-squares coefficients."""
    shifted = x - x[0]
    coefficients = np.linalg.lstsq(
        shifted - shifted.mean(axis=0), y - y.mean(), rcond=1e-10
    )[0]
    return np.concatenate([[y.mean() - x.mean(axis=0) @ coefficients], coefficients])


def fit(trips: pd.DataFrame, features=FEATURES) -> np.ndarray:
    return fit_least_squares(
        trips[features].to_numpy(float), trips.fare_amount.to_numpy()
    )


def compute_residuals(trips: pd.DataFrame, parameters, features=FEATURES) -> np.ndarray:
    predicted = parameters[0] + trips[features].to_numpy(float) @ np.asarray(
        parameters[1:]
    )
    return trips.fare_amount.to_numpy() - predicted


def scores(trips: pd.DataFrame, residuals: np.ndarray) -> tuple[float, float | None]:
    """Return the mean absolute error and R-squared."""
    fares = trips.fare_amount.to_numpy()
    r2_score = 1 - np.mean(residuals**2) / fares.var() if np.ptp(fares) else None
    return np.abs(residuals).mean(), r2_score


def compute_ridge_residuals(
    train: pd.DataFrame,
    test: pd.DataFrame,
    numeric_cols: list[str],
    categorical_cols: list[str],
) -> np.ndarray:
    """Return test residuals for a fit with an L2 penalty of 1 on each one-hot training level."""
    levels = [
        (name, level)
        for name in categorical_cols
        for level in train[name].map(str).unique()
    ]

    def build_design_matrix(trips):
        category_values = {
            name: trips[name].map(str).to_numpy() for name in categorical_cols
        }
        one_hot = [category_values[name] == level for name, level in levels]
        return np.column_stack(
            [np.ones(len(trips)), trips[numeric_cols].to_numpy(float), *one_hot]
        )

    x = build_design_matrix(train)
    penalty = np.eye(x.shape[1])[1 + len(numeric_cols) :]
    targets = np.concatenate([train.fare_amount, np.zeros(len(penalty))])
    solution = np.linalg.lstsq(np.vstack([x, penalty]), targets)[0]
    return test.fare_amount.to_numpy() - build_design_matrix(test) @ solution


def fit_model_versions(trips: pd.DataFrame) -> list[tuple]:
    """Return each load's cumulative trip count and fitted parameters (None below 50 trips)."""
    versions = []
    for load_timestamp in trips.load_timestamp.unique():
        cumulative_trips = trips[trips.load_timestamp <= load_timestamp]
        parameters = (
            fit(cumulative_trips) if len(cumulative_trips) >= 50 else [None] * 6
        )
        versions.append(
            (load_timestamp.to_pydatetime(), len(cumulative_trips), *parameters)
        )
    return versions
