from collections import Counter
from math import nan

from farehouse.operators.scratch import create_small_df
from farehouse.plans.dashboard import datasets, queries
from farehouse.plans.fares.sql import SCORED_TRIPS
from farehouse.plans.gold.metrics import HOURLY, rebuild_gold
from farehouse.plans.silver.clean import clean_trips
from farehouse.tables import MODEL_METRICS, TAXI_PREDICTIONS
from tests.builders import make_dataframe, make_trip
from tests.compare import assert_same_rows, rows_of, run_sql


def test_kpi_avg_fare_weights_hours_equally_and_revenue_skips_nan(spark, lake):
    rows = [
        *[make_trip("2019-01-06 10:00", fare_amount=12.34, total_amount=411_522.5)] * 3,
        make_trip("2019-01-06 11:00", fare_amount=12.35, total_amount=nan),
    ]
    HOURLY.rebuild(lake, clean_trips(make_dataframe(spark, rows)))
    expected = [(4, 12.345, 1_234_567.5, "4", "$12.34", "$1,234,568")]
    assert_same_rows(datasets.headline_figures(lake), expected)


def test_kpis_handle_empty_input(spark, lake):
    HOURLY.rebuild(lake, clean_trips(make_dataframe(spark, [])))
    assert_same_rows(datasets.headline_figures(lake), [(0, None, 0.0, "0", None, "$0")])


def test_dashboard_builds_in_display_order_without_trained_model(spark, lake):
    saturday_trip = make_trip("2019-01-12 09:00", payment_type=2, fare_amount=20.0)
    rebuild_gold(
        lake,
        clean_trips(
            make_dataframe(
                spark, [saturday_trip, saturday_trip, make_trip("2019-01-06 10:00")]
            )
        ),
    )
    dashboard = {
        name: rows_of(dataset)
        for name, dataset in datasets.build_dashboard(lake).items()
    }
    assert dashboard["chart_points"] == [
        ("trips_by_hour", "total_trips", 9, "9", 2),
        ("trips_by_hour", "total_trips", 10, "10", 1),
        ("fare_tip_by_hour", "avg_fare", 9, "9", 20),
        ("fare_tip_by_hour", "avg_fare", 10, "10", 10),
        ("fare_tip_by_hour", "avg_tip", 9, "9", 2),
        ("fare_tip_by_hour", "avg_tip", 10, "10", 2),
        ("by_day", "avg_fare", 0, "Sunday", 10),
        ("by_day", "avg_fare", 6, "Saturday", 20),
        ("by_day", "total_trips", 0, "Sunday", 1),
        ("by_day", "total_trips", 6, "Saturday", 2),
        ("by_payment", "total_trips", 2, "Cash", 2),
        ("by_payment", "total_trips", 1, "Credit Card", 1),
    ]
    assert [row[0] for row in dashboard["daily_table"]] == [0, 6]
    assert [row[0] for row in dashboard["payment_table"]] == [2, 1]
    assert (
        dashboard["model_card"]
        == dashboard["prediction_scatter"]
        == dashboard["prediction_sample"]
        == []
    )


def test_model_card_shows_stored_metrics(spark, lake):
    predictions_df = spark.range(20_000).selectExpr(
        *(f"1 AS {c}" for c in TAXI_PREDICTIONS.columns)
    )
    lake[TAXI_PREDICTIONS].replace(predictions_df)
    lake[MODEL_METRICS].replace(create_small_df(spark, [], MODEL_METRICS.columns))
    assert datasets.model_card(lake).isEmpty()
    metrics_row = ("model", 1.2349, -1234.5, "[]", 0.0, "{}", 1, 1)
    lake[MODEL_METRICS].replace(
        create_small_df(spark, [metrics_row], MODEL_METRICS.columns)
    )
    expected = [("model", 1.2349, -1234.5, 20_000, "$1.23", "-1234.5000", "20,000")]
    assert_same_rows(datasets.model_card(lake), expected)


def test_prediction_preview_returns_5000_numbered_scored_trips(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    preview = rows_of(queries.dashboard_prediction_preview(spark, data_dir))
    assert sorted(row[:2] for row in preview) == [
        (n, n <= 100) for n in range(1, 5_001)
    ]
    all_predictions = Counter(
        row[2:] for row in rows_of(run_sql(data_dir, SCORED_TRIPS))
    )
    assert Counter(row[2:] for row in preview) <= all_predictions
