"""Test the random sampling queries on a dataset larger than the sample size."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from farehouse.plans.dashboard.queries import dashboard_model_card
from farehouse.plans.fares import queries
from farehouse.plans.gold.queries import approx_hourly_metrics
from farehouse.schemas import PICKUP
from tests.brute_force import FEATURES, load_clean_trips, compute_residuals, fit, scores


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def table(data_dir):
    return load_clean_trips(data_dir)


def count_trip_occurrences(trips_pdf):
    return Counter(
        trips_pdf[[*FEATURES, "fare_amount"]].itertuples(index=False, name=None)
    )


def get_pickup_months(trips_pdf):
    return trips_pdf[PICKUP].dt.to_period("M")


def test_sample_preserves_hour_month_and_zone_distributions(spark, data_dir, table):
    sample_pdf = queries.trip_sample_exact(spark, data_dir).toArrow().to_pandas()
    assert len(sample_pdf) == 100_000 and count_trip_occurrences(
        sample_pdf
    ) <= count_trip_occurrences(table)
    for sample_values, population_values in (
        (sample_pdf.pickup_hour, table.pickup_hour),
        (sample_pdf.pu_location_id, table.pu_location_id),
        (get_pickup_months(sample_pdf), get_pickup_months(table)),
    ):
        frequency_diffs = sample_values.value_counts(normalize=True).sub(
            population_values.value_counts(normalize=True)
        )
        assert frequency_diffs.abs().max() < 0.01


def test_split_ratio_is_consistent_across_hours_and_months(spark, data_dir, table):
    split_pdf = queries.train_test_split_exact(spark, data_dir).toArrow().to_pandas()
    is_test = split_pdf.split_name == "test"
    assert count_trip_occurrences(split_pdf) == count_trip_occurrences(
        table
    ) and is_test.sum() == math.ceil(len(table) / 5)
    for periods in (split_pdf.pickup_hour, get_pickup_months(split_pdf)):
        test_fractions = (
            is_test.groupby(periods).agg(["mean", "size"]).query("size >= 1000")
        )
        assert test_fractions["mean"].between(0.15, 0.25).all()


def test_approx_hourly_metrics_are_within_sampling_error(spark, data_dir, table):
    hourly_estimates = approx_hourly_metrics(spark, data_dir).collect()
    assert sum(hour.sampled_trips for hour in hourly_estimates) == 100_000
    for hour, sampled_trips, estimated_trips, mean_fare in hourly_estimates:
        fares = table.fare_amount[table.pickup_hour == hour]
        expected = len(fares) * 100_000 / len(table)
        assert sampled_trips == pytest.approx(expected, abs=4 * math.sqrt(expected))
        assert estimated_trips == pytest.approx(sampled_trips * len(table) / 100_000)
        assert mean_fare == pytest.approx(
            fares.mean(), abs=4 * fares.std() / math.sqrt(sampled_trips)
        )


def test_model_trained_on_sample_is_near_optimal_on_full_dataset(
    spark, data_dir, table
):
    [model] = queries.fare_model_training(spark, data_dir).collect()
    residuals = compute_residuals(
        table, [model.intercept, *json.loads(model.coefficients).values()]
    )
    mae, r2_score = scores(table, residuals)
    assert (model.training_rows, model.test_rows) == (80_000, 20_000)
    assert np.sum(residuals**2) <= 1.05 * np.sum(
        compute_residuals(table, fit(table)) ** 2
    )
    assert model.mae == pytest.approx(mae, rel=0.2)
    assert model.r2_score == pytest.approx(r2_score, abs=0.15)

    [model_card] = dashboard_model_card(spark, data_dir).collect()
    assert model_card[:4] == (model.model_name, model.mae, model.r2_score, 20_000)
    predictions_pdf = (
        queries.fare_predictions_table(spark, data_dir).toArrow().to_pandas()
    )
    assert predictions_pdf.residual.abs().mean() == pytest.approx(model.mae, abs=0.001)
