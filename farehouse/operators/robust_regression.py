"""Robust linear regression that is less sensitive to label outliers than least squares.

Each step is one aggregation over the input, with the current parameters inlined as literals. No
plan builds on an earlier result, so lineage never grows; the input should be cheap to rescan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from farehouse.functions.literals import double_literal
from farehouse.operators.normal_equations import solve, squared_error
from farehouse.operators.regression import Regression

# Line search step sizes along the Newton direction, all evaluated in a single pass.
_STEP_SIZES = (
    2,
    1,
    0.7,
    0.5,
    0.35,
    0.25,
    0.12,
    0.06,
    0.03,
    0.01,
    3e-3,
    1e-3,
    1e-4,
    1e-5,
    0,
)
_MIN_SMOOTHING = 1e-5


@dataclass(frozen=True)
class TrimmedFit:
    row_count: int
    parameters: np.ndarray
    rmse: float


@dataclass(frozen=True)
class AbsoluteFit:
    """A least absolute deviations fit. No linear model has an MAE below ``lower_bound``."""

    row_count: int
    parameters: np.ndarray
    mae: float
    lower_bound: float
    iterations: int


def trimmed_fits(
    df: DataFrame, regression: Regression, refits: int, spread: float, floor: float
) -> Iterator[TrimmedFit]:
    """Yield a fit on all rows, then drop outliers and refit up to ``refits`` times.

    A row is an outlier if its absolute residual exceeds both ``floor`` and ``spread`` times the
    previous fit's RMSE. Dropped rows stay excluded, and iteration stops when no outliers remain.
    """
    last_count = None
    for _ in range(refits + 1):
        moments = regression.total_moments(df)
        if moments is None or moments[0] == last_count:
            return
        last_count = moments[0]
        parameters = solve(moments)
        rmse = math.sqrt(squared_error(moments, parameters) / last_count)
        yield TrimmedFit(int(last_count), parameters, rmse)
        threshold = double_literal(max(spread * rmse, floor))
        df = df.filter(f"abs({regression.residual(parameters)}) <= {threshold}")


def least_absolute_fit(
    df: DataFrame,
    regression: Regression,
    relative_gap: float = 0.004,
    absolute_gap: float = 5e-5,
    max_iterations: int = 100,
) -> AbsoluteFit | None:
    """Minimise the MAE to within the duality gap tolerances; return None for empty input.

    Newton's method minimises the surrogate loss sqrt(error**2 + smoothing**2) as the smoothing
    decreases. Each Newton step also yields a feasible point of the dual linear programme, and so a
    lower bound on the optimal MAE. Iteration stops when the best fit is close enough to that bound,
    usually after three to six iterations of two passes each.
    """
    moments = regression.total_moments(df)
    if moments is None:
        return None
    best_params = params = solve(moments)
    smoothing = max(
        0.1 * math.sqrt(squared_error(moments, params) / moments[0]), _MIN_SMOOTHING
    )
    best_mae, lower_bound = math.inf, 0.0
    for iteration in range(1, max_iterations + 1):
        errors_df = _with_derivatives(df, regression.residual(params), smoothing)
        newton = replace(regression, label="_slope / _curvature")
        direction = solve(
            newton.total_moments(errors_df, weight="_curvature"), tolerance=1e-14
        )
        losses, maes, bound = _evaluate_step_sizes(
            errors_df, regression.prediction(direction), smoothing
        )

        lower_bound = max(lower_bound, bound)
        if min(maes) < best_mae:
            best_mae = min(maes)
            best_params = params + _STEP_SIZES[np.argmin(maes)] * direction
        if best_mae <= lower_bound * (1 + relative_gap) + absolute_gap:
            return AbsoluteFit(
                int(moments[0]), best_params, best_mae, lower_bound, iteration
            )

        step = _STEP_SIZES[np.argmin(losses)]
        params = params + step * direction
        if step >= 0.5 or step == 0:
            smoothing = max(smoothing / 4, best_mae * relative_gap / 2, _MIN_SMOOTHING)
    raise ArithmeticError(
        f"the error is {best_mae}, but may be as low as {lower_bound}"
    )


def _with_derivatives(df: DataFrame, residual: str, smoothing: float) -> DataFrame:
    """Add each row's ``_error`` and the smoothed loss derivatives, ``_slope`` and ``_curvature``.

    A small damping term is added to the curvature. Without it, a few heavily duplicated rows could
    dominate the Newton step so much that the other rows are effectively ignored.
    """
    smoothing_sq = double_literal(smoothing**2)
    return (
        df.selectExpr("*", f"{residual} AS _error")
        .selectExpr("*", f"sqrt(_error * _error + {smoothing_sq}) AS _loss")
        .selectExpr(
            "*",
            "_error / _loss AS _slope",
            f"({smoothing_sq} / (_loss * _loss) + 0.001D) / _loss AS _curvature",
        )
    )


def _evaluate_step_sizes(
    errors_df: DataFrame, shift_expr: str, smoothing: float
) -> tuple[list[float], list[float], float]:
    """Return the smoothed loss and MAE for each step size, along with the dual bound."""
    eps = double_literal(smoothing)
    step_errors = [
        f"(_error - {double_literal(step)} * _shift)" for step in _STEP_SIZES
    ]
    losses = ", ".join(
        f"avg(sqrt({error} * {error} + {eps} * {eps}))" for error in step_errors
    )
    maes = ", ".join(f"avg(abs({error}))" for error in step_errors)
    [summary] = (
        errors_df.selectExpr("*", f"{shift_expr} AS _shift")
        .selectExpr("_error", "_shift", "_slope - _curvature * _shift AS _dual")
        .selectExpr(
            f"array({losses}) AS losses",
            f"array({maes}) AS maes",
            "coalesce(try_divide(avg(_error * _dual), max(abs(_dual))), 0) AS bound",
        )
        .collect()
    )
    return summary.losses, summary.maes, summary.bound
