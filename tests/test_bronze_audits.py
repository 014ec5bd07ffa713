from datetime import timedelta
from math import nan

import pytest

from farehouse.plans.bronze import audits
from farehouse.plans.bronze.convert import convert_rows
from farehouse.schemas import LINEAGE_COLUMNS, SOURCE_SCHEMA
from tests.builders import parse_timestamp, make_dataframe, make_source_row, make_trip
from tests.compare import assert_same_rows


def convert_source_files(spark, files):
    rows = (
        row | {"file_path": path, "file_row": row_index}
        for path, file_rows in files.items()
        for row_index, row in enumerate(file_rows)
    )
    return convert_rows([make_dataframe(spark, rows, LINEAGE_COLUMNS | SOURCE_SCHEMA)])


@pytest.mark.parametrize("bitmap_loads", [512, 3], ids=["few loads", "many loads"])
def test_duplicate_trips_are_counted_across_all_loads(spark, bitmap_loads):
    load_times = [
        parse_timestamp("2019-01-10") + timedelta(days=day) for day in range(130)
    ]
    duplicate_trips = [
        make_trip(tip_amount=nan, vendor_id=None, load_timestamp=ts)
        for ts in load_times * 2
    ]
    duplicates_df = audits.find_duplicate_trips(
        make_dataframe(spark, [*duplicate_trips, make_trip()]), bitmap_loads
    )
    assert_same_rows(
        duplicates_df.select("copies", "loads", "first_load", "last_load"),
        [(260, 130, load_times[0], load_times[-1])],
    )


def test_duplicate_files_require_same_trips_with_same_counts(spark):
    a = make_source_row()
    b = make_source_row(tipAmount=None)
    files = {
        "first": [a, a, b],
        "reordered": [b, a, make_source_row(vendorID=" 1")],
        "other": [a, b, b],
    }
    assert_same_rows(
        audits.find_duplicate_files(convert_source_files(spark, files)),
        [("reordered", "first", 3)],
    )


def test_partition_values_are_parsed_from_file_paths(spark):
    pickups = [
        parse_timestamp("2018-12-31 23:59:59"),
        parse_timestamp("2019-01-31 23:59:59"),
        parse_timestamp("2019-02-01"),
        None,
    ]
    rows = [make_source_row(tpepPickupDateTime=pickup) for pickup in pickups]
    staged_df = convert_source_files(
        spark, {"puYear=2019/puMonth=1/a": rows, "inbox/b": rows[:1]}
    )
    assert_same_rows(
        audits.audit_partitions(audits.with_partition_columns(staged_df)),
        [
            (2019, 1, 1, 4, 1, 1, 1, 1, pickups[0], pickups[2]),
            (None, None, 1, 1, 0, 0, 0, 1, pickups[0], pickups[0]),
        ],
    )


def test_empty_table_profile_includes_every_numeric_column(spark):
    profile_df = audits.profile_columns(make_dataframe(spark, []))
    assert_same_rows(profile_df.drop("column_name"), [(0,) * 6 + (None,) * 3] * 14)
