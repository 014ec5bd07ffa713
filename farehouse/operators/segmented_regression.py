"""Piecewise linear regression with a separate fit for each category and each band within it."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.literals import double_literal
from farehouse.operators.grouping import aggregate
from farehouse.operators.joins import null_safe_join, join_lookup
from farehouse.operators.normal_equations import solve
from farehouse.operators.regression import Regression, solve_groups
from farehouse.operators.scratch import materialize

_SEGMENT = ["_category", "_band"]


@dataclass(frozen=True)
class Segmentation:
    """SQL expressions for a row's nullable integer category and its zero-based band index."""

    category: str
    band: str
    band_count: int

    def assign(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"bigint({self.category}) AS _category", f"int({self.band}) AS _band"
        )


@dataclass(frozen=True)
class SegmentedModel:
    """A fitted model. ``fits`` is a materialized table of ``_parameters`` by category and band."""

    regression: Regression
    segmentation: Segmentation
    overall: np.ndarray
    fits: DataFrame

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column, falling back to the global fit for unfitted categories."""
        segment_pred, global_pred = map(
            self.regression.prediction, ("_parameters", self.overall)
        )
        joined = join_lookup(self.segmentation.assign(df), self.fits, _SEGMENT)
        scored = joined.withColumn(
            output_col, expr(f"coalesce({segment_pred}, {global_pred})")
        )
        return scored.drop(*_SEGMENT, "_parameters")


def fit_segmented(
    df: DataFrame,
    regression: Regression,
    segmentation: Segmentation,
    min_rows: int = 20,
    prior_weight: float = 0.1,
) -> SegmentedModel | None:
    """Fit the whole segment hierarchy in one pass, solving on the executors.

    Every segment with at least ``min_rows`` rows gets its own fit, with no cap on the number of
    segments. Smaller segments fall back to their parent's fit, which includes their rows. Each fit
    is shrunk towards its parent, which acts as a prior equivalent to ``prior_weight`` rows.
    Returns None for empty input.
    """
    band_moments = materialize(
        regression.moments(segmentation.assign(df), _SEGMENT), "band-moments"
    )
    sum_expr = f"{regression.each_moment('sum(moments[{0}])')} AS moments"
    [[global_moments]] = aggregate(band_moments, [], sum_expr).collect()
    if global_moments[0] is None:
        return None

    prior = double_literal(prior_weight)
    smoothed_moments = regression.each_moment(
        f"moments[{{0}}] + {prior} * above[{{0}}] / above[0]"
    )
    has_min_rows = f"moments[0] >= {min_rows}"
    category_moments = (
        aggregate(band_moments, ["_category"], sum_expr)
        .filter(has_min_rows)
        .selectExpr(
            "*", f"array({', '.join(map(double_literal, global_moments))}) AS above"
        )
        .selectExpr("_category", f"{smoothed_moments} AS above")
        .selectExpr(
            "*", f"explode(sequence(0, {segmentation.band_count - 1})) AS _band"
        )
    )
    segment_moments = null_safe_join(
        category_moments, band_moments, _SEGMENT, "left"
    ).selectExpr(*_SEGMENT, f"if({has_min_rows}, {smoothed_moments}, above) AS moments")
    fits = solve_groups(segment_moments).selectExpr(
        *_SEGMENT, "parameters AS _parameters"
    )
    return SegmentedModel(
        regression, segmentation, solve(global_moments), materialize(fits, "band-fits")
    )
