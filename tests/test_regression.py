"""Tests for the regression operators on small, often degenerate inputs."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from farehouse.operators.effects_regression import fit_effects
from farehouse.operators.normal_equations import solve, squared_error
from farehouse.operators.regression import Regression
from farehouse.operators.robust_regression import least_absolute_fit, trimmed_fits
from farehouse.operators.scratch import create_small_df
from farehouse.operators.segmented_regression import Segmentation, fit_segmented
from tests.brute_force import fit_least_squares, compute_ridge_residuals
from tests.compare import assert_same_rows

TWO_FEATURE_REGRESSION = Regression(("a", "b"), "y")
A, B, NOISE = np.random.default_rng(0).uniform(0, 10, (3, 40))

DESIGN_MATRICES = {
    "regular": (A, B),
    "one constant": (A, np.full(40, 1 / 3)),
    "one all zero": (np.zeros(40), B),
    "both constant": (np.full(40, 2.1), np.full(40, 7.0)),
    "collinear": (A, 3 * A + 2),
    "far apart in size": (A / 1_000, B * 1_000),
    "two rows": (A[:2], B[:2]),
    "one row": (A[:1], B[:1]),
}


def make_regression_df(spark, a, b, y):
    return create_small_df(
        spark, zip(a, b, y), {"a": "double", "b": "double", "y": "double"}
    )


@pytest.mark.parametrize("design", DESIGN_MATRICES)
def test_solve_returns_minimum_norm_least_squares_solution(spark, design):
    a, b = DESIGN_MATRICES[design]
    x = np.column_stack([a, b])
    y = 1 + 2 * a - b + NOISE[: len(a)]
    moments = TWO_FEATURE_REGRESSION.total_moments(make_regression_df(spark, a, b, y))
    expected = fit_least_squares(x, y)
    assert solve(moments) == pytest.approx(expected, rel=1e-7, abs=1e-8)
    min_squared_error = np.sum((y - expected[0] - x @ expected[1:]) ** 2)
    assert squared_error(moments, expected) == pytest.approx(
        min_squared_error, rel=1e-6, abs=1e-9
    )


def test_fit_is_numerically_stable_with_many_duplicates(spark):
    a, b, y = A.round(2), B.round(2), NOISE.round(2)
    duplicates_df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "2.13D", "7.77D", "9.99D"
    )
    x = np.vstack([np.column_stack([a, b]), np.tile([2.13, 7.77], (1_000_000, 1))])
    expected = fit_least_squares(x, np.append(y, np.full(1_000_000, 9.99)))
    assert TWO_FEATURE_REGRESSION.fit(
        make_regression_df(spark, a, b, y).union(duplicates_df)
    ) == pytest.approx(expected, rel=1e-9)


def test_empty_input_returns_no_fit(spark):
    empty_df = make_regression_df(spark, [], [], []).selectExpr("*", "1L AS kind")
    assert TWO_FEATURE_REGRESSION.fit(empty_df) is None
    assert least_absolute_fit(empty_df, TWO_FEATURE_REGRESSION) is None
    assert (
        list(
            trimmed_fits(
                empty_df, TWO_FEATURE_REGRESSION, refits=2, spread=3, floor=0.01
            )
        )
        == []
    )
    assert fit_effects(empty_df, TWO_FEATURE_REGRESSION, ["kind"]) is None
    assert (
        fit_segmented(empty_df, TWO_FEATURE_REGRESSION, Segmentation("kind", "0", 1))
        is None
    )


def test_r_squared_is_null_when_all_labels_are_equal(spark):
    scores_df = TWO_FEATURE_REGRESSION.scores(
        make_regression_df(spark, A, B, np.full(40, 0.1)), "y - 1.1D"
    )
    assert_same_rows(scores_df, [(40, -1.0, 1.0, None)])


@pytest.mark.parametrize(
    "copies",
    [[1] * 40, [21] + [1] * 39, [1, 10_000, 1, 10_000, 10]],
    ids=[
        "distinct",
        "a third are copies of an outlier",
        "two points outweigh the others",
    ],
)
def test_least_absolute_fit_bounds_exact_optimum(spark, copies):
    num_points = len(copies)
    y = (1 + 2 * A - B + NOISE + np.where(np.arange(40) % 9 == 0, 300, 0))[:num_points]
    x = np.column_stack([np.ones(40), A, B])[:num_points]
    # At least one optimal fit passes through three points, so trying all triples finds the optimum.
    candidate_fits = [
        np.linalg.solve(x[list(t)], y[list(t)])
        for t in combinations(range(num_points), 3)
    ]
    x, y = np.repeat(x, copies, axis=0), np.repeat(y, copies)
    min_mae = np.abs(y[:, None] - x @ np.transpose(candidate_fits)).mean(axis=0).min()
    fit = least_absolute_fit(
        make_regression_df(spark, x[:, 1], x[:, 2], y), TWO_FEATURE_REGRESSION
    )
    assert fit.mae == pytest.approx(np.abs(y - x @ fit.parameters).mean())
    assert fit.lower_bound - 1e-6 <= min_mae <= fit.mae <= min_mae * 1.005 + 1e-4


def test_trimming_stops_when_no_outliers_remain(spark):
    y = 1 + 2 * A - B + np.where(np.arange(40) == 0, 500, 0)
    fits = list(
        trimmed_fits(
            make_regression_df(spark, A, B, y),
            TWO_FEATURE_REGRESSION,
            refits=5,
            spread=3,
            floor=0.01,
        )
    )
    assert [fit.row_count for fit in fits] == [40, 39]
    assert [*fits[-1].parameters, fits[-1].rmse] == pytest.approx(
        [1, 2, -1, 0], abs=1e-6
    )


def test_effects_match_one_hot_ridge_fit(spark):
    columns = {
        "a": "double",
        "kind": "bigint",
        "zone": "bigint",
        "fare_amount": "double",
    }
    train_rows = [
        (A[n], [1, None][n % 2], int(n % 3 == 0), A[n] + n % 2 + NOISE[n])
        for n in range(40)
    ]
    unseen_rows = [(1.0, 5, 0, 3.0), (1.0, None, None, 3.0)]
    pandas_df = pd.DataFrame(
        train_rows + unseen_rows, columns=list(columns), dtype=object
    )
    pandas_df = pandas_df.astype({"a": float, "fare_amount": float})
    model = fit_effects(
        create_small_df(spark, train_rows, columns),
        Regression(("a",), "fare_amount"),
        ["kind", "zone"],
    )
    scored_df = model.with_residual(
        create_small_df(spark, train_rows + unseen_rows, columns), "error"
    )
    expected = compute_ridge_residuals(
        pandas_df[:40], pandas_df, ["a"], ["kind", "zone"]
    )
    assert_same_rows(scored_df.select("error"), zip(expected), tolerance=1e-7)


def test_high_cardinality_effects_match_one_hot_ridge_fit(spark):
    df = spark.range(6_300, numPartitions=2).selectExpr(
        "rand(1) AS a",
        "pmod(xxhash64(id), 3) AS kind",
        "id % 2100 AS zone",
        "a + kind + sin(zone) + rand(2) AS fare_amount",
    )
    pandas_df = df.toArrow().to_pandas()
    model = fit_effects(df, Regression(("a",), "fare_amount"), ["kind", "zone"])
    expected = compute_ridge_residuals(pandas_df, pandas_df, ["a"], ["kind", "zone"])
    assert_same_rows(
        model.with_residual(df, "e").select("e"), zip(expected), True, 1e-6
    )


def test_many_flat_fare_segments_are_fitted_separately(spark):
    df = spark.range(240_000).selectExpr(
        "id % 7 AS a", "id % 1200 AS kind", "5 + kind / 10 AS y"
    )
    model = fit_segmented(df, Regression(("a",), "y"), Segmentation("kind", "0", 1))
    assert model.fits.count() == 1_200
    assert model.predict(df, "p").selectExpr("max(abs(y - p))").first()[0] < 0.05


def test_segments_are_fitted_separately_and_unseen_segments_use_global_fit(spark):
    regression = Regression(("a",), "y")
    df = spark.range(3_000).selectExpr(
        "id % 100 / 10 AS a",
        "nullif(id % 3, 0) AS kind",
        "CASE WHEN kind IS NULL THEN 50 WHEN kind = 1 THEN abs(a - 5) ELSE 2 * a END AS y",
    )
    model = fit_segmented(df, regression, Segmentation("kind", "a >= 5", 2))
    assert model.predict(df, "p").selectExpr("max(abs(y - p))").first()[0] < 0.01
    unseen_df = model.predict(spark.sql("SELECT 2D AS a, 9 AS kind"), "p")
    assert unseen_df.first().p == pytest.approx(regression.fit(df) @ [1, 2])
