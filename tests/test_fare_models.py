"""Test the fare model queries against NumPy reference implementations."""

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from farehouse.operators.scratch import create_small_df
from farehouse.plans.fares import challengers, queries, scoring, training, validation
from farehouse.plans.fares.model import FEATURE_NAMES
from farehouse.plans.silver.clean import clean_trips
from farehouse.plans.silver.queries import read_clean_trips
from farehouse.plans.silver.sql import CLEAN_TRIPS
from farehouse.schemas import PICKUP
from farehouse.sources.exports import EXPORT_SCHEMAS
from farehouse.tables import MODEL_METRICS, TAXI_PREDICTIONS
from tests.brute_force import (
    FEATURES,
    load_clean_trips,
    compute_residuals,
    fit,
    compute_ridge_residuals,
    scores,
)
from tests.builders import make_dataframe, make_trip
from tests.compare import assert_matches_sql, assert_same_rows, rows_of

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def table(awkward_dir):
    return load_clean_trips(awkward_dir)


def compute_holdout_metrics(key, train_pdf, test_pdf):
    return (
        key,
        len(train_pdf),
        len(test_pdf),
        *scores(test_pdf, compute_residuals(test_pdf, fit(train_pdf))),
    )


def make_models_df(spark, *models):
    rows = (
        (model_id, f"model {model_id}", "[]", intercept, json.dumps(coefficients))
        for model_id, intercept, coefficients in models
    )
    return create_small_df(spark, rows, EXPORT_SCHEMAS["fare_models"])


def test_fit_on_all_trips(spark, awkward_dir, table):
    expected = [
        (len(table), *fit(table), *scores(table, compute_residuals(table, fit(table))))
    ]
    assert_same_rows(
        queries.fare_model_fit_all(spark, awkward_dir), expected, tolerance=TOLERANCE
    )


def test_fit_per_zone(spark, awkward_dir, table):
    expected = []
    for zone in set(table.pu_location_id):
        zone_pdf = table[[value == zone for value in table.pu_location_id]]
        fit_result = (
            *fit(zone_pdf),
            *scores(zone_pdf, compute_residuals(zone_pdf, fit(zone_pdf))),
        )
        expected.append(
            (zone, len(zone_pdf), *(fit_result if len(zone_pdf) >= 50 else [None] * 8))
        )
    assert_same_rows(
        queries.fare_model_per_zone(spark, awkward_dir), expected, tolerance=TOLERANCE
    )


def test_cross_validation(spark, awkward_dir, table):
    folds = table[PICKUP].dt.dayofyear % 5
    expected = [
        compute_holdout_metrics(n, table[folds != n], table[folds == n])
        for n in range(5)
    ]
    result = queries.fare_model_cross_validation(spark, awkward_dir)
    assert_same_rows(result, expected, tolerance=TOLERANCE)


def test_monthly_backtest(spark, awkward_dir, table):
    months = table[PICKUP].dt.date.map(lambda day: day.replace(day=1))
    expected = [
        compute_holdout_metrics(month, table[months < month], table[months == month])
        for month in set(months)
        if (months < month).sum() >= 1_000
    ]
    result = queries.fare_model_monthly_backtest(spark, awkward_dir)
    assert_same_rows(result, expected, tolerance=TOLERANCE)


def test_forward_selection(spark, awkward_dir, table):
    selected, expected = [], []
    for step in range(1, 6):
        candidate_residuals = {
            name: compute_residuals(
                table, fit(table, [*selected, name]), [*selected, name]
            )
            for name in FEATURES
            if name not in selected
        }
        selected.append(
            min(
                candidate_residuals,
                key=lambda name: np.sum(candidate_residuals[name] ** 2),
            )
        )
        expected.append(
            (step, selected[-1], *scores(table, candidate_residuals[selected[-1]]))
        )
    result = queries.fare_model_forward_selection(spark, awkward_dir)
    assert_same_rows(result, expected, tolerance=TOLERANCE)


def test_forward_selection_breaks_ties_by_feature_order(spark, awkward_dir):
    trips_df = read_clean_trips(spark, awkward_dir).selectExpr(
        *FEATURES, "3 + 2.5D * trip_distance AS fare_amount"
    )
    other_features = [name for name in FEATURES if name != "trip_distance"]
    steps = validation.run_forward_selection(trips_df).collect()
    assert [step.feature for step in steps] == ["trip_distance", *other_features]


def test_outlier_refit(spark, awkward_dir, table):
    expected = []
    for iteration in range(6):
        residuals = compute_residuals(table, fit(table))
        rmse = math.sqrt(np.mean(residuals**2))
        expected.append((iteration, len(table), *fit(table), rmse))
        table = table[np.abs(residuals) <= max(3 * rmse, 0.01)]
    result = queries.fare_model_outlier_refit(spark, awkward_dir)
    assert_same_rows(result, expected, tolerance=TOLERANCE)


def test_least_absolute_fit_matches_irls_reference_mae(spark, awkward_dir, table):
    design_matrix = np.column_stack(
        [np.ones(len(table)), table[FEATURES].to_numpy(float)]
    )
    reference_params = fit(table)
    for _ in range(300):
        sqrt_weights = 1 / np.sqrt(
            np.maximum(np.abs(compute_residuals(table, reference_params)), 1e-6)
        )
        reference_params = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], table.fare_amount * sqrt_weights
        )[0]
    [(count, *params, mae, _)] = queries.fare_model_least_absolute(
        spark, awkward_dir
    ).collect()
    assert count == len(table)
    assert mae == pytest.approx(np.abs(compute_residuals(table, params)).mean())
    assert mae <= np.abs(compute_residuals(table, reference_params)).mean() * 1.005


def test_categorical_model(spark, awkward_dir, table):
    is_test = table[PICKUP].dt.day % 5 == 0
    numeric_features = list(challengers.METERED_FARE_REGRESSION.features)
    categorical_features = list(challengers.CATEGORICAL_FEATURES)
    residuals = compute_ridge_residuals(
        table[~is_test], table, numeric_features, categorical_features
    )
    expected = [
        (split_name, mask.sum(), *scores(table[mask], residuals[mask]))
        for split_name, mask in (("train", ~is_test), ("test", is_test))
    ]
    assert_same_rows(
        queries.fare_model_categorical(spark, awkward_dir),
        expected,
        tolerance=TOLERANCE,
    )


def test_holdout_results_are_empty_for_single_day(spark):
    train_day_df, test_day_df = (
        clean_trips(make_dataframe(spark, [make_trip(f"2019-01-{day} 10:00")] * 3))
        for day in (11, 15)
    )
    assert validation.cross_validate(train_day_df).isEmpty()
    assert challengers.score_categorical(train_day_df).isEmpty()
    assert challengers.predict_piecewise(test_day_df).isEmpty()


def test_all_models_handle_zero_variance_input(spark):
    sunday_trips = [
        make_trip(f"2019-01-{n} 10:00", trip_distance=1 / 3, fare_amount=9.7)
        for n in (13, 20)
    ]
    trips_df = clean_trips(make_dataframe(spark, sunday_trips * 500))
    intercept_only_fit = (1_000, 9.7, 0, 0, 0, 0, 0)
    assert_same_rows(challengers.fit_all(trips_df), [(*intercept_only_fit, 0, None)])
    assert_same_rows(
        challengers.fit_per_zone(trips_df), [(10, *intercept_only_fit, 0, None)]
    )
    assert_same_rows(
        challengers.fit_least_absolute(trips_df), [(*intercept_only_fit, 0, 1)]
    )
    assert_same_rows(
        challengers.refit_without_outliers(trips_df), [(0, *intercept_only_fit, 0)]
    )
    assert_same_rows(
        challengers.predict_piecewise(trips_df).select("predicted_fare"), [(9.7,)] * 500
    )
    assert_same_rows(
        challengers.score_categorical(trips_df).drop("split_name"), [(500, 0, None)] * 2
    )
    assert_same_rows(
        validation.cross_validate(trips_df).drop("fold"), [(500, 500, 0, None)] * 2
    )
    expected_steps = [
        (step, name, 0, None) for step, name in enumerate(FEATURES, start=1)
    ]
    assert_same_rows(validation.run_forward_selection(trips_df), expected_steps)
    correlations_df = validation.compute_feature_correlations(trips_df).select(
        "covariance", "correlation"
    )
    assert_same_rows(correlations_df, [(0, None)] * 15)


def test_piecewise_model_outperforms_linear_model_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    trips_pdf = load_clean_trips(data_dir)
    is_test = trips_pdf[PICKUP].dt.day % 5 == 0
    linear_mae, _ = scores(
        trips_pdf[is_test],
        compute_residuals(trips_pdf[is_test], fit(trips_pdf[~is_test])),
    )
    result = queries.fare_model_nonlinear(spark, data_dir).toArrow().to_pandas()
    assert sorted(result.actual_fare) == sorted(trips_pdf[is_test].fare_amount)
    assert (
        np.abs(result.actual_fare - result.predicted_fare).to_numpy().mean()
        < 0.8 * linear_mae
    )


def test_holdout_labels_do_not_leak_into_piecewise_model(spark, awkward_dir):
    trips_df = read_clean_trips(spark, awkward_dir)
    altered_fare_expr = f"if({challengers.IS_TEST_DAY}, 1D, fare_amount) AS fare_amount"
    altered_df = trips_df.selectExpr("* EXCEPT (fare_amount)", altered_fare_expr)
    assert_same_rows(
        challengers.predict_piecewise(trips_df).drop("actual_fare"),
        challengers.predict_piecewise(altered_df).drop("actual_fare"),
    )


def test_sample_returns_all_trips_for_small_input(spark, awkward_dir):
    assert_matches_sql(
        queries.trip_sample_exact(spark, awkward_dir), awkward_dir, CLEAN_TRIPS
    )


def test_split_preserves_all_trips_and_holds_out_20_percent(spark, awkward_dir, table):
    split_df = queries.train_test_split_exact(spark, awkward_dir)
    expected = table[[PICKUP, *FEATURES, "fare_amount"]].itertuples(index=False)
    assert_same_rows(split_df.drop("split_name"), expected)
    assert split_df.where("split_name = 'test'").count() == math.ceil(len(table) / 5)


def test_training_fits_train_split_and_stores_test_predictions(
    spark, awkward_dir, lake
):
    trips_df = read_clean_trips(spark, awkward_dir)
    training.train_fare_model(lake, trips_df, sample_size=1_001)

    predictions_df = lake[TAXI_PREDICTIONS].read()
    sample_pdf = training.get_training_sample(trips_df, 1_001).toArrow().to_pandas()
    test_pdf = (
        predictions_df.selectExpr(*FEATURES, "actual_fare AS fare_amount")
        .toArrow()
        .to_pandas()
    )
    train_rows = Counter(sample_pdf.itertuples(index=False)) - Counter(
        test_pdf.itertuples(index=False)
    )
    params = fit(pd.DataFrame(list(train_rows.elements())))
    predicted = (test_pdf.fare_amount - compute_residuals(test_pdf, params)).round(2)
    expected = test_pdf.assign(
        predicted=predicted, residual=(test_pdf.fare_amount - predicted).round(2)
    )
    assert_same_rows(predictions_df, expected.itertuples(index=False))

    intercept, *coefficients = params.round(4).tolist()
    features_json_prefix = (
        '["PICKUP_HOUR", "PICKUP_DAY_OF_WEEK", "TRIP_DISTANCE", "PASSENGER_COUNT", '
    )
    expected_metrics = (
        "LinearRegression_FarePrediction",
        *np.round(scores(test_pdf, compute_residuals(test_pdf, params)), 4),
        features_json_prefix + '"TRIP_DURATION_MINUTES"]',
        intercept,
        json.dumps(dict(zip(FEATURE_NAMES, coefficients))),
        800,
        201,
    )
    assert_same_rows(lake[MODEL_METRICS].read(), [expected_metrics])


def test_training_on_single_trip_clears_metrics_and_predictions(spark, lake):
    training.train_fare_model(
        lake, clean_trips(make_dataframe(spark, [make_trip()] * 2))
    )
    assert_same_rows(
        lake[MODEL_METRICS].read().select("mae", "r2_score"), [(0.0, None)]
    )
    assert (
        training.train_fare_model(
            lake, clean_trips(make_dataframe(spark, [make_trip()]))
        )
        is None
    )
    assert (
        lake[MODEL_METRICS].read().isEmpty() and lake[TAXI_PREDICTIONS].read().isEmpty()
    )


def test_train_test_report_totals_match_full_dataset(spark, awkward_dir, table):
    train_row, test_row = rows_of(
        queries.fare_model_train_test_report(spark, awkward_dir)
    )
    assert (test_row[:2], train_row[1] + test_row[1]) == (
        ("test", math.ceil(len(table) / 5)),
        len(table),
    )
    assert train_row[4:] == test_row[4:]
    total_error = np.abs(compute_residuals(table, train_row[4:])).sum()
    assert train_row[1] * train_row[2] + test_row[1] * test_row[2] == pytest.approx(
        total_error
    )


def test_scoring_uses_latest_model_and_rounds_half_to_even(spark, lake):
    trips_df = clean_trips(
        make_dataframe(
            spark, [make_trip(trip_distance=1.0), make_trip(trip_distance=3.0)]
        )
    )
    models_df = make_models_df(
        spark, (7, -1.0, {"TRIP_DISTANCE": 0.125}), (3, 99.0, {})
    )
    scored_df = scoring.score_trips(lake, trips_df, models_df)
    expected = [(7, -0.88, 10.88), (7, -0.62, 10.62)]
    assert_same_rows(
        scored_df.select("model_id", "predicted_fare", "residual"), expected
    )


def test_scoring_returns_no_rows_without_model(spark, lake):
    trips_df = clean_trips(make_dataframe(spark, [make_trip()]))
    models_df = make_models_df(spark)
    assert scoring.score_trips(lake, trips_df, models_df).isEmpty()
    assert scoring.compare_models(trips_df, models_df).isEmpty()
    assert scoring.compute_error_by_segment(
        scoring.predict(trips_df, models_df)
    ).isEmpty()
    assert scoring.find_largest_residuals(
        scoring.predict(trips_df, models_df)
    ).isEmpty()


def test_predict_rejects_model_with_unknown_feature(spark):
    models_df = make_models_df(spark, (1, 0.0, {"WEATHER": 1}))
    with pytest.raises(ValueError, match="WEATHER"):
        scoring.predict(clean_trips(make_dataframe(spark, [])), models_df)


def test_compare_models_ranks_all_models_across_batches(spark):
    models_df = make_models_df(
        spark, *((model_id, 10.0 + (44 - model_id) // 2, {}) for model_id in range(45))
    )
    ranked_df = scoring.compare_models(
        clean_trips(make_dataframe(spark, [make_trip()])), models_df
    )
    expected_order = sorted(
        range(45), key=lambda model_id: ((44 - model_id) // 2, model_id)
    )
    assert_same_rows(
        ranked_df.select("mae_rank", "model_id"), enumerate(expected_order, start=1)
    )
