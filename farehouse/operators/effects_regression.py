"""Ridge regression with one effect per level of each integer categorical column.

Grouped aggregations reduce the input to sparse normal equations: co-occurrence counts for each pair
of levels, and per-level sums of the numeric variables. No one-hot encoding is needed. Each unknown
is keyed by a ``(factor, level)`` struct: a categorical column's index and value, or factor -1 and
the index of the intercept or a slope.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.literals import double_literal
from farehouse.operators.grouping import aggregate, stack_records
from farehouse.operators.joins import join_lookup
from farehouse.operators.regression import Regression
from farehouse.operators.scratch import cached, materialize
from farehouse.operators.sparse_equations import solve_conjugate_gradient

_NUMERIC_FACTOR = -1
_RHS_FACTOR = -2


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. ``effects`` has a ``(factor, level, value)`` row per training level."""

    regression: Regression
    categories: Sequence[str]
    parameters: np.ndarray
    effects: DataFrame

    def with_residual(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the residual (label minus prediction). Levels unseen in training have zero effect."""
        effect_cols = [f"_effect_{factor}" for factor in range(len(self.categories))]
        for factor, (category, effect_col) in enumerate(
            zip(self.categories, effect_cols)
        ):
            lookup_df = self.effects.filter(f"factor = {factor}").selectExpr(
                f"level AS {category}", f"value AS {effect_col}"
            )
            df = join_lookup(df, lookup_df, [category])
        total_effect = " + ".join(
            f"coalesce({effect_col}, 0)" for effect_col in effect_cols
        )
        residual = f"{self.regression.residual(self.parameters)} - ({total_effect})"
        return df.withColumn(output_col, F.expr(residual)).drop(*effect_cols)


def fit_effects(
    df: DataFrame,
    regression: Regression,
    categories: Sequence[str],
    penalty: float = 1.0,
) -> EffectsModel | None:
    """Minimise the squared errors plus ``penalty`` times the squared effects.

    The intercept and slopes are not penalised, and null is treated as a separate level. The
    equations stay on the executors; only model-sized vectors are collected to the driver.
    Returns None for empty input.
    """
    spark = df.sparkSession
    entries = materialize(
        _build_normal_equations(df, regression, categories, penalty), "equations"
    )
    rank_expr = f"if(equation.factor = {_NUMERIC_FACTOR}, -equation.level, value)"
    unknowns = aggregate(
        entries,
        ["equation"],
        f"equation.factor = {_NUMERIC_FACTOR} AS is_numeric",
        f"sum({rank_expr}) FILTER (WHERE unknown = equation) AS rank",
        f"sum(value) FILTER (WHERE unknown.factor = {_RHS_FACTOR}) AS right_side",
    ).toArrow()
    if not unknowns.num_rows:
        return None
    # Sort the intercept, slopes and most frequent levels first: they are coupled to all others.
    unknowns = unknowns.sort_by([("is_numeric", "descending"), ("rank", "descending")])
    keys = unknowns.select(["equation"])
    index_df = spark.createDataFrame(
        keys.append_column("line", pa.array(np.arange(len(keys))))
    )
    matrix = entries.join(index_df, "equation").join(
        index_df.toDF("unknown", "place"), "unknown"
    )
    with cached(matrix.select("line", "place", "value")) as cached_matrix:
        solution = solve_conjugate_gradient(
            cached_matrix, unknowns["right_side"].to_numpy()
        )
    solution_df = spark.createDataFrame(keys.append_column("value", pa.array(solution)))
    effects = materialize(solution_df.select("equation.*", "value"), "effects")
    return EffectsModel(
        regression, categories, solution[: len(regression.features) + 1], effects
    )


def _term_key(factor: int | str, level: int | str) -> str:
    return f"named_struct('factor', int({factor}), 'level', bigint({level}))"


def _matrix_entry(equation: str, unknown: str, value: str) -> dict[str, str]:
    return {"equation": equation, "unknown": unknown, "value": f"double({value})"}


def _build_normal_equations(
    df: DataFrame, regression: Regression, categories: Sequence[str], penalty: float
) -> DataFrame:
    """Return the sparse matrix and right-hand side as ``(equation, unknown, value)`` entries."""
    variables = ["1D", *regression.features, regression.label]
    row_keys = [_term_key(_NUMERIC_FACTOR, i) for i in range(len(variables) - 1)]
    col_keys = [*row_keys, _term_key(_RHS_FACTOR, 0)]
    numeric_entries = df.selectExpr(
        stack_records(
            _matrix_entry(row_key, col_key, f"sum(double({a}) * ({b}))")
            for row_key, a in zip(row_keys, variables)
            for col_key, b in zip(col_keys, variables)
        )
    )

    sum_cols = [f"_v{i}" for i in range(len(variables))]
    exploded = df.selectExpr(
        f"posexplode(array({', '.join(categories)})) AS (_factor, _level)",
        *(f"double({expr}) AS {name}" for expr, name in zip(variables, sum_cols)),
    )
    level_sums = aggregate(
        exploded, ["_factor", "_level"], *(f"sum({v}) AS {v}" for v in sum_cols)
    )
    level_key = _term_key("_factor", "_level")
    level_entries = level_sums.selectExpr(
        stack_records(
            [_matrix_entry(level_key, level_key, f"_v0 + {double_literal(penalty)}")]
            + [
                _matrix_entry(level_key, key, total)
                for key, total in zip(col_keys, sum_cols)
            ]
            + [
                _matrix_entry(key, level_key, total)
                for key, total in zip(row_keys, sum_cols)
            ]
        )
    )

    entries = numeric_entries.union(level_entries)
    if len(categories) > 1:
        entries = entries.union(_count_co_occurrences(df, categories))
    return entries.filter("value IS NOT NULL")


def _count_co_occurrences(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    level_pairs = df.selectExpr(
        stack_records(
            {"i": str(i), "j": str(j), "a": f"bigint({a})", "b": f"bigint({b})"}
            for (i, a), (j, b) in combinations(enumerate(categories), 2)
        )
    )
    key_a = _term_key("i", "a")
    key_b = _term_key("j", "b")
    counts = aggregate(level_pairs, ["i", "j", "a", "b"], "count(*) AS n")
    return counts.selectExpr(
        stack_records(
            [_matrix_entry(key_a, key_b, "n"), _matrix_entry(key_b, key_a, "n")]
        )
    )
