"""Test reports on small sets of trips against manually calculated results."""

from datetime import date
from math import inf, nan

import pytest

from farehouse.plans.bronze import audits
from farehouse.plans.bronze.convert import convert_records, convert_rows
from farehouse.plans.dashboard.datasets import compute_fare_density
from farehouse.plans.fares import scoring
from farehouse.plans.gold import breakdowns, estimates
from farehouse.plans.silver import reports
from farehouse.plans.silver.clean import clean_trips
from farehouse.schemas import LINEAGE_COLUMNS, PICKUP, SOURCE_SCHEMA
from farehouse.sources.exports import EXPORT_SCHEMAS
from tests.builders import (
    parse_timestamp,
    make_dataframe,
    record,
    make_source_row,
    make_trip,
)
from tests.compare import assert_same_rows

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)


@pytest.fixture
def bronze(spark):
    return lambda *rows: make_dataframe(spark, rows).coalesce(2)


@pytest.fixture
def silver(bronze):
    return lambda *rows: clean_trips(bronze(*rows))


@pytest.fixture
def predicted(silver):
    """Build cleaned trips with a predicted fare of $5 per mile minus $1."""
    return lambda *rows: silver(*rows).selectExpr(
        "*", "5 * trip_distance - 1 AS prediction"
    )


def test_file_report_locates_first_error_by_row_then_column(spark):
    rows = [
        make_source_row(file_path="good", file_row=0),
        make_source_row(file_path="mixed", file_row=1),
        make_source_row(file_path="mixed", file_row=9, vendorID="x"),
        make_source_row(
            file_path="mixed", file_row=4, puLocationId="x", paymentType="x"
        ),
        make_source_row(file_path="bad", file_row=2, paymentType="1,5"),
    ]
    assert_same_rows(
        audits.build_file_report(
            convert_rows([make_dataframe(spark, rows, LINEAGE_COLUMNS | SOURCE_SCHEMA)])
        ),
        [
            ("good", "LOADED", 1, 1, 0, None, None),
            ("mixed", "PARTIALLY_LOADED", 3, 1, 2, 4, "puLocationId"),
            ("bad", "LOAD_FAILED", 1, 0, 1, 2, "paymentType"),
        ],
    )


def test_error_summary_and_json_profile_count_malformed_records(spark):
    # All but the first record are intentionally malformed.
    payloads = ["{}", '{"vendorID":2},{"vendorID":3}]', '{"vendorID":4},null] junk']
    payloads += [record(vendorID="1e30", extra="x"), record(extra=True)]
    rows = (
        {"file_path": "f", "file_row": i, "record_json": payload}
        for i, payload in enumerate(payloads)
    )
    records_df = make_dataframe(spark, rows, EXPORT_SCHEMAS["staged_records"])
    assert_same_rows(
        audits.summarize_errors(convert_records(records_df).filter("is_rejected")),
        [
            ("f", None, "not_an_object", 2, 1),
            ("f", "vendorID", "out_of_range", 1, 3),
            ("f", "extra", "not_a_number", 2, 3),
        ],
    )
    [unreadable_row] = (
        audits.profile_json_fields(records_df)
        .filter("json_type = 'unreadable'")
        .collect()
    )
    assert unreadable_row[:4] == ("f", None, "unreadable", 2)


def test_column_profile_counts_nulls_and_non_finite_values_separately(bronze):
    bronze_df = bronze(
        *(make_trip(tip_amount=tip) for tip in (None, nan, -inf, 0.0, -0.0, -2.0, 10.0))
    )
    profile_df = audits.profile_columns(bronze_df).filter("column_name = 'tip_amount'")
    assert_same_rows(profile_df, [("tip_amount", 1, 2, 4, 2, 1, 3, -2.0, 10.0, 2.0)])


def test_arrival_delays_count_calendar_days(bronze):
    pickups = [
        "2019-01-11 00:00",
        "2019-01-10 00:00",
        "2019-01-09 23:59",
        "2019-01-09 00:00",
    ]
    delays_df = audits.compute_arrival_delays(
        bronze(*map(make_trip, pickups), make_trip(**{PICKUP: None}))
    )
    assert_same_rows(delays_df, [(-1, 1, 0.25), (0, 1, 0.5), (1, 2, 1.0)])


def test_cleaning_report_distinguishes_single_and_multi_rule_failures(bronze):
    bronze_df = bronze(
        make_trip(),
        make_trip(fare_amount=nan),
        make_trip(fare_amount=None, passenger_count=7),
        make_trip(minutes=-5),
    )
    assert_same_rows(
        reports.build_cleaning_report(bronze_df).select(
            "rule_name", "failed_rows", "only_rule_rows"
        ),
        [("fare", 2, 1), ("distance", 0, 0), ("passengers", 1, 0), ("time_order", 1, 0)]
        + [("duration", 1, 0)],
    )


def test_yield_by_load_includes_null_vendor_group(bronze):
    first_load = make_trip()["load_timestamp"]
    second_load = parse_timestamp("2019-02-01")
    bronze_df = bronze(
        *[make_trip()] * 3,
        make_trip(minutes=0),
        make_trip(vendor_id=None),
        make_trip(minutes=0, load_timestamp=second_load),
    )
    assert_same_rows(
        reports.compute_yield_by_load(bronze_df),
        [
            (first_load, 1, 4, 3, 0.25),
            (first_load, None, 1, 1, 0.0),
            (second_load, 1, 1, 0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1_000, 0], ids=["few refunds", "many refunds"]
)
def test_each_refund_cancels_at_most_one_trip(bronze, broadcast_rows):
    refund = {"fare_amount": -10.0, "total_amount": -13.3}
    single_trip = make_trip(vendor_id=None)
    repeated_trip = make_trip("2019-02-02 10:00")
    unmatched_trips = make_trip("2019-03-03 10:00"), make_trip(
        "2019-03-03 10:00", fare_amount=-9.0
    )
    bronze_df = bronze(
        single_trip,
        *[single_trip | refund] * 2,
        *[repeated_trip] * 3,
        *[repeated_trip | refund] * 2,
        *unmatched_trips,
    )
    assert_same_rows(
        reports.compute_refunded_revenue(bronze_df, broadcast_rows),
        [(JANUARY, 1, 13.3), (FEBRUARY, 2, 26.6)],
    )


def test_zone_peak_hour_ties_resolve_to_earliest_hour(lake, silver):
    hourly_trips = (make_trip(f"2019-01-06 {hour:02}:00") for hour in (3, 7, 7, 22, 22))
    other_zone_trips = [make_trip(pu_location_id=None, tip_amount=None)]
    other_zone_trips += [make_trip(pu_location_id=5, tip_amount=nan)] * 2
    assert_same_rows(
        breakdowns.rebuild_zone_metrics(lake, silver(*hourly_trips, *other_zone_trips)),
        [
            (10, 5, 10.0, 2.0, 2.0, 15.0, 66.5, 0.625, 7),
            (None, 1, 10.0, 2.0, None, 15.0, 13.3, 0.125, 10),
            (5, 2, 10.0, 2.0, nan, 15.0, 26.6, 0.25, 10),
        ],
    )


def test_top_routes_break_ties_by_destination(silver):
    trips_df = silver(
        *(make_trip(do_location_id=zone) for zone in (9, 9, 3, 2, None, None, None))
    )
    assert_same_rows(
        breakdowns.find_top_routes(trips_df, count=2),
        [(10, 9, 1, 2, 10.0, 15.0, 26.6), (10, 2, 2, 1, 10.0, 15.0, 13.3)],
    )


def test_metrics_cube_distinguishes_null_payment_type_from_subtotals(silver):
    cube_df = breakdowns.build_metrics_cube(
        silver(make_trip(), make_trip(payment_type=None, fare_amount=20.0))
    )
    time_groupings = {
        "": (None, None),
        "hour": (10, None),
        "day": (None, 0),
        "hour+day": (10, 0),
    }
    expected = [
        (name or "all", *keys, None, 2, 15.0) for name, keys in time_groupings.items()
    ]
    for payment_type, fare in ((1, 10.0), (None, 20.0)):
        expected += [
            (f"{name}+payment".strip("+"), *keys, payment_type, 1, fare)
            for name, keys in time_groupings.items()
        ]
    assert_same_rows(cube_df.select(cube_df.columns[:6]), expected)


def test_revenue_components_skip_nulls_and_propagate_nan(silver):
    trips_df = silver(
        make_trip(),
        make_trip(tip_amount=None),
        make_trip(payment_type=None, total_amount=nan),
    )
    assert_same_rows(
        breakdowns.compute_revenue_components(trips_df),
        [
            (JANUARY, 1, 2, 20.0, 1.0, 1.0, 2.0, 0.0, 0.6, 26.6, 2.0),
            (JANUARY, None, 1, 10.0, 0.5, 0.5, 2.0, 0.0, 0.3, nan, nan),
        ],
    )


def test_busiest_routes_use_inclusive_threshold_and_ignore_null_routes(silver):
    trips_df = silver(
        *(
            make_trip(do_location_id=zone)
            for zone in (1, 1, 1, 1, 1, 2, 2, 2, 3, 3, None)
        )
    )
    assert_same_rows(
        estimates.find_busiest_routes(trips_df, min_share=0.3), [(10, 1, 5), (10, 2, 3)]
    )


def test_errors_by_segment_include_the_null_segment(predicted):
    trips_df = predicted(
        make_trip(),
        make_trip(trip_distance=4.0, fare_amount=16.0),
        make_trip(rate_code_id=None),
    )
    assert_same_rows(
        scoring.compute_error_by_segment(trips_df)
        .filter("segment = 'rate_code_id'")
        .drop("segment"),
        [(1, 2, -1.0, 2.0, 1 - 10 / 18), (None, 1, 1.0, 1.0, None)],
    )


def test_largest_residuals_break_ties_by_pickup_time(predicted):
    trips_df = predicted(
        make_trip("2019-01-06 11:00", fare_amount=13.0),
        make_trip("2019-01-06 09:00", fare_amount=5.0),
        make_trip("2019-01-06 08:00"),
        make_trip(pu_location_id=None),
    )
    assert_same_rows(
        scoring.find_largest_residuals(trips_df, 2).select(
            "pu_location_id", "residual_rank", "residual"
        ),
        [(10, 1, -4.0), (10, 2, 4.0), (None, 1, 1.0)],
    )


def test_fare_density_floors_positive_and_negative_values(predicted):
    trips_df = predicted(
        make_trip(),
        make_trip(fare_amount=10.99),
        make_trip(fare_amount=11.0),
        make_trip(trip_distance=0.1),
    )
    assert_same_rows(
        compute_fare_density(trips_df),
        [(10, 9, 2, 0.5), (11, 9, 1, 0.25), (10, -1, 1, 0.25)],
    )
