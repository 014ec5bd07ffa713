"""Linear regression implemented as an aggregation.

Moments are sufficient statistics for a least-squares fit. Spark pre-aggregates them within each
task, so input rows are never shuffled, regardless of group size. Moments are also additive: one
pass covers all folds, months or loads, and a stream never has to reprocess earlier rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from farehouse.functions.literals import double_literal
from farehouse.operators.grouping import aggregate
from farehouse.operators.normal_equations import SCALE, solve


@dataclass(frozen=True)
class Regression:
    """A linear regression with an intercept. Features and label are non-null SQL expressions.

    Parameters are always the intercept followed by the coefficients in feature order.
    """

    features: tuple[str, ...]
    label: str

    def moments(
        self, df: DataFrame, keys: Sequence[str] = (), weight: str = "1D"
    ) -> DataFrame:
        """Return the grouping keys and a ``moments`` array for each group."""
        variables = [*self.features, self.label]
        names = [f"_v{i}" for i in range(len(variables))]
        scaled_exprs = [
            f"({expr}) * {SCALE}D AS {name}" for expr, name in zip(variables, names)
        ]
        products = [
            *names,
            *(f"{a} * {b}" for a, b in combinations_with_replacement(names, 2)),
        ]
        sums = ", ".join(f"sum({product} * _weight)" for product in products)
        scaled_df = df.selectExpr("*", f"{weight} AS _weight", *scaled_exprs)
        return aggregate(scaled_df, keys, f"array(sum(_weight), {sums}) AS moments")

    def total_moments(self, df: DataFrame, weight: str = "1D") -> np.ndarray | None:
        """Return the moments over all rows, or None for empty input."""
        [[moments]] = self.moments(df, weight=weight).collect()
        return None if moments[0] is None else np.array(moments)

    def fit(self, df: DataFrame) -> np.ndarray | None:
        """Return the least-squares parameters, or None for empty input."""
        moments = self.total_moments(df)
        return None if moments is None else solve(moments)

    def each_moment(self, template: str) -> str:
        """Build a SQL array by substituting each moment's index for ``{0}`` in the template."""
        dim = len(self.features) + 2
        return f"array({', '.join(map(template.format, range(dim * (dim + 1) // 2)))})"

    def running_moments(
        self, moments_df: DataFrame, order_col: str, period_expr: str
    ) -> DataFrame:
        """Return the cumulative moments up to and including each group, ordered by ``order_col``.

        ``period_expr`` is SQL that buckets the ordering, such as the date of a timestamp. Periods
        are summed in parallel, and only their totals go through a single-partition window.
        """
        grouped = moments_df.selectExpr(
            order_col, "moments", f"{period_expr} AS period"
        )
        totals = aggregate(
            grouped, ["period"], f"{self.each_moment('sum(moments[{0}])')} AS total"
        )
        prior_window = (
            "ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        prior_sums = self.each_moment(
            f"coalesce(sum(total[{{0}}]) OVER ({prior_window}), 0)"
        )
        period_window = f"PARTITION BY period ORDER BY {order_col}"
        running = self.each_moment(
            f"earlier[{{0}}] + sum(moments[{{0}}]) OVER ({period_window})"
        )
        offsets = totals.selectExpr("period", f"{prior_sums} AS earlier")
        return grouped.join(offsets, "period").selectExpr(
            order_col, f"{running} AS moments"
        )

    def prediction(self, parameters: Sequence[float] | str) -> str:
        """Return SQL for the prediction, given parameter values or the name of an array column."""
        if isinstance(parameters, str):
            intercept, *slopes = (
                f"{parameters}[{i}]" for i in range(len(self.features) + 1)
            )
        else:
            intercept, *slopes = map(double_literal, parameters)
        terms = (
            f"{slope} * ({expr})"
            for slope, expr in zip(slopes, self.features, strict=True)
        )
        return f"({' + '.join([intercept, *terms])})"

    def residual(self, parameters: Sequence[float] | str) -> str:
        return f"({self.label} - {self.prediction(parameters)})"

    def mae(self, residual: str) -> str:
        """Return a SQL aggregate for the mean absolute error."""
        return f"avg(abs({residual}))"

    def r2_score(self, residual: str) -> str:
        """Return a SQL aggregate for R-squared against the group mean; null for constant labels."""
        unexplained = f"try_divide(avg({residual} * {residual}), var_pop({self.label}))"
        return f"if(min({self.label}) < max({self.label}), 1 - {unexplained}, NULL)"

    def scores(
        self, df: DataFrame, residual: str, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return each group's keys, ``row_count``, ``mean_residual``, ``mae`` and ``r2_score``."""
        return aggregate(
            df.selectExpr("*", f"{residual} AS _residual"),
            keys,
            "count(*) AS row_count",
            "avg(_residual) AS mean_residual",
            f"{self.mae('_residual')} AS mae",
            f"{self.r2_score('_residual')} AS r2_score",
        )


def solve_groups(moments_df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Convert each group's ``moments`` to ``training_rows`` and ``parameters`` on the executors.

    A group with fewer than ``min_rows`` rows gets null parameters.
    """

    @pandas_udf("array<double>")
    def solve_udf(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda moments: solve(moments) if moments[0] >= min_rows else None
        )

    fit_cols = {
        "training_rows": F.expr("bigint(moments[0])"),
        "parameters": solve_udf("moments"),
    }
    return moments_df.withColumns(fit_cols).drop("moments")
