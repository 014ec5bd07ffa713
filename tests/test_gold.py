from datetime import date
from math import nan

import numpy as np
import pandas as pd
import pytest

from farehouse.plans.gold import by_date, estimates, metrics, queries
from farehouse.plans.silver.clean import clean_trips
from farehouse.schemas import PICKUP
from farehouse.tables import DAILY_METRICS, DATE_METRICS
from tests.brute_force import load_clean_trips
from tests.builders import make_dataframe, make_trip
from tests.compare import assert_same_rows


def trips(spark, *rows):
    return clean_trips(make_dataframe(spark, rows))


def test_payment_metrics_label_codes_skip_nulls_and_propagate_nan(spark, lake):
    rows = [
        *(
            make_trip(payment_type=2, fare_amount=fare, tip_amount=None)
            for fare in (10.0, 10.25)
        ),
        make_trip(payment_type=9, total_amount=nan),
        *(make_trip(payment_type=None, tip_amount=tip) for tip in (1.0, None, 2.0)),
    ]
    assert_same_rows(
        metrics.PAYMENT.rebuild(lake, trips(spark, *rows)),
        [
            (None, None, 3, 10.0, 1.5, 39.9),
            (2, "Cash", 2, 10.13, None, 26.6),
            (9, None, 1, 10.0, 2.0, nan),
        ],
        ordered=True,
    )


def test_incremental_merge_matches_rebuild_after_crash_and_replay(
    spark, lake, stop_before
):
    first_batch = [
        make_trip(fare_amount=10.004),
        make_trip(fare_amount=10.004, tip_amount=None),
    ]
    second_batch = [make_trip(fare_amount=10.009)]
    third_batch = [make_trip("2019-01-07 23:00:00", payment_type=None)]
    metrics.rebuild_gold(lake, trips(spark, *first_batch))
    stop_before(DAILY_METRICS)
    with pytest.raises(OSError, match="simulated stop"):
        metrics.merge_into_gold(lake, trips(spark, *second_batch), "second")
    for label, batch in (
        ("second", second_batch),
        ("third", third_batch),
        ("second", second_batch),
    ):
        metrics.merge_into_gold(lake, trips(spark, *batch), label)
    merged_df = metrics.read_all_metrics(lake)
    metrics.rebuild_gold(lake, trips(spark, *first_batch, *second_batch, *third_batch))
    assert_same_rows(merged_df, metrics.read_all_metrics(lake))


def test_backfill_is_idempotent_and_writes_only_affected_dates(spark, lake):
    existing_df = trips(
        spark, make_trip("2019-01-01 10:00"), make_trip("2019-01-02 10:00")
    )
    new_df = trips(
        spark,
        make_trip("2019-01-02 11:00", fare_amount=20.0),
        make_trip("2019-01-03 10:00"),
    )
    by_date.rebuild_date_metrics(lake, existing_df)
    for _ in range(2):
        by_date.backfill_date_metrics(lake, new_df, "new")
    table = lake[DATE_METRICS]
    jan_1, jan_2, jan_3 = (date(2019, 1, day) for day in (1, 2, 3))
    assert_same_rows(
        table.read(table.writes()[1:]).select("pickup_date"), [(jan_2,), (jan_3,)]
    )
    assert_same_rows(
        table.read().select("pickup_date", "total_trips", "avg_fare", "last_load"),
        [(jan_1, 1, 10.0, "full"), (jan_2, 2, 15.0, "new"), (jan_3, 1, 10.0, "new")],
    )


def test_approx_quantiles_are_input_values_within_rank_error(spark):
    trips_df = spark.range(120_000).selectExpr(
        "if(id < 7, 5, id % 2) AS pickup_hour",
        "exp(randn(1)) AS fare_amount",
        "if(id % 3 = 0, 1D, rand(2) * 20) AS trip_distance",
        "id % 240 AS trip_duration_minutes",
    )
    trips_by_hour = dict(list(trips_df.toArrow().to_pandas().groupby("pickup_hour")))
    result = estimates.compute_hourly_quantiles(trips_df).collect()
    assert len(result) == 3 * 3 * 3
    for hour, measure, percentile, count, estimate in result:
        values = trips_by_hour[hour][measure].to_numpy()
        assert count == len(values) and estimate in values
        assert np.sum(values <= estimate) >= (percentile / 100 - 0.001) * count - 1
        assert np.sum(values < estimate) <= (percentile / 100 + 0.001) * count + 1


def test_approx_distinct_routes_are_within_tolerance_for_every_period(
    spark, awkward_dir
):
    trips_pdf = load_clean_trips(awkward_dir)
    pickup_dates = trips_pdf[PICKUP].dt.date
    keys_by_grain = {
        "day": pickup_dates,
        "month": pickup_dates.map(lambda d: d.replace(day=1)),
    }
    expected = {
        (grain, key): group
        for grain, keys in keys_by_grain.items()
        for key, group in trips_pdf.groupby(keys)
    }
    expected["all", None] = trips_pdf
    result = queries.approx_distinct_routes(spark, awkward_dir).collect()
    assert len(result) == len(expected)
    for grain, period_start, trip_count, estimated_routes in result:
        period_pdf = expected[grain, period_start]
        exact_routes = len(
            period_pdf[["pu_location_id", "do_location_id"]].dropna().drop_duplicates()
        )
        assert trip_count == len(period_pdf) and abs(
            estimated_routes - exact_routes
        ) <= max(2, 0.05 * exact_routes)


def test_distinct_route_count_is_zero_when_dropoff_location_is_null(spark):
    result = estimates.estimate_distinct_routes(
        trips(spark, make_trip(do_location_id=None))
    )
    assert_same_rows(result.select("trips", "routes"), [(1, 0)] * 3)


def test_approx_hourly_metrics_are_exact_when_all_trips_are_sampled(spark, awkward_dir):
    fares_by_hour = load_clean_trips(awkward_dir).groupby("pickup_hour").fare_amount
    expected = pd.concat(
        [fares_by_hour.size(), fares_by_hour.size() * 1.0, fares_by_hour.mean()], axis=1
    )
    assert_same_rows(
        queries.approx_hourly_metrics(spark, awkward_dir), expected.itertuples()
    )


def test_approx_hourly_metrics_scale_sample_counts_to_population(spark):
    sample_df = trips(
        spark, make_trip(), make_trip(fare_amount=20.0), make_trip("2019-01-06 11:00")
    )
    assert_same_rows(
        estimates.estimate_hourly_metrics(sample_df, 3, 30),
        [(10, 2, 20, 15), (11, 1, 10, 10)],
    )
