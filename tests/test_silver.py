from math import inf, nan

from farehouse.plans.silver.clean import (
    append_to_silver,
    clean_trips,
    get_quarantined_trips,
    rebuild_silver,
)
from farehouse.plans.silver.reports import build_cleaning_report
from farehouse.schemas import DROPOFF
from farehouse.tables import SILVER_TRIPS
from tests.builders import make_dataframe, make_trip
from tests.compare import assert_same_rows

# Boundary cases for every validation rule, as (trip, expected failed rules) pairs.
VALIDATION_CASES = [
    *((make_trip(fare_amount=fare), "") for fare in (0.01, 499.99)),
    *(
        (make_trip(fare_amount=fare), "fare")
        for fare in (0.0, 500.0, -1.0, None, nan, inf)
    ),
    *((make_trip(trip_distance=miles), "") for miles in (0.01, 99.99)),
    *(
        (make_trip(trip_distance=miles), "distance")
        for miles in (0.0, 100.0, None, nan)
    ),
    *((make_trip(passenger_count=passengers), "") for passengers in (1, 6)),
    *(
        (make_trip(passenger_count=passengers), "passengers")
        for passengers in (0, 7, None)
    ),
    *((make_trip(minutes=minutes), "time_order,duration") for minutes in (0, -5)),
    (make_trip(**{DROPOFF: None}), "time_order,duration"),
    (make_trip("2019-01-06 10:00:00", minutes=59 / 60), "duration"),
    (make_trip("2019-01-06 10:00:59", minutes=1 / 60), ""),
    (make_trip("2019-01-06 10:00:00", minutes=240 + 59 / 60), ""),
    (make_trip("2019-01-06 10:00:59", minutes=240 + 1 / 60), "duration"),
    (make_trip("2041-01-01 00:00:00", payment_type=None, total_amount=nan), ""),
    (make_trip(fare_amount=0.0, passenger_count=0), "fare,passengers"),
]


def test_each_trip_is_valid_or_quarantined_with_failed_rules(spark):
    bronze_df = make_dataframe(
        spark,
        (
            row | {"vendor_id": case_id}
            for case_id, (row, _) in enumerate(VALIDATION_CASES)
        ),
    )
    valid_df = clean_trips(bronze_df).selectExpr("vendor_id", "''")
    quarantined_df = get_quarantined_trips(bronze_df).select(
        "vendor_id", "failed_rules"
    )
    assert_same_rows(
        valid_df.union(quarantined_df),
        enumerate(failed_rules for _, failed_rules in VALIDATION_CASES),
    )


def test_time_features_use_wall_clock_time(spark):
    sunday_in_dst_gap = "2019-03-10 02:30:15"
    saturday_night = "2019-01-12 23:59:00"
    bronze_df = make_dataframe(
        spark, [make_trip(sunday_in_dst_gap, 60), make_trip(saturday_night, 2)]
    )
    feature_columns = ["pickup_hour", "pickup_day_of_week", "trip_duration_minutes"]
    assert_same_rows(
        clean_trips(bronze_df).select(feature_columns), [(2, 0, 60), (23, 6, 2)]
    )


def test_cleaning_report_lists_every_rule_for_empty_input(spark):
    rule_names = ["fare", "distance", "passengers", "time_order", "duration"]
    report_df = build_cleaning_report(make_dataframe(spark, []))
    assert_same_rows(
        report_df, [(name, 0, 0, 0, 0, None) for name in rule_names], ordered=True
    )


def test_rebuild_and_append_are_idempotent(spark, lake):
    batch_df = make_dataframe(
        spark, [make_trip(), make_trip(), make_trip(fare_amount=0.0)]
    )
    rebuild_silver(lake, batch_df)
    files_before_append = set(rebuild_silver(lake, batch_df).inputFiles())
    for _ in range(2):
        append_to_silver(lake, batch_df, "second_load")
    silver_df = lake[SILVER_TRIPS].read()
    assert silver_df.count() == 4 and files_before_append < set(silver_df.inputFiles())
