"""Tests for loading the bronze table from Parquet files on disk."""

import hashlib
import os
from datetime import timezone
from math import nan

import pyarrow.parquet as pq
import pytest

from farehouse.operators.scratch import materialize
from farehouse.plans.bronze.convert import extract_invalid_values
from farehouse.plans.bronze.load import (
    JANUARY_PATTERN,
    YEAR_PATTERN,
    load_history,
    load_new_files,
    load_records,
    load_stage,
    read_quarantined_rows,
)
from farehouse.schemas import PICKUP, SOURCE_SCHEMA, TRIP_COLUMNS
from farehouse.sources.exports import EXPORT_SCHEMAS
from farehouse.sources.stage import FolderStage
from farehouse.tables import BRONZE_TRIPS, LOAD_LOG, LOAD_REJECTS
from tests.builders import (
    JANUARY_FILE,
    parse_timestamp,
    make_dataframe,
    record,
    make_source_row,
    make_trip,
    write_file,
)
from tests.compare import assert_same_rows

MARCH_PARTITION = "puYear=2019/puMonth=3"


@pytest.fixture
def root(tmp_path):
    stage_dir = tmp_path / "the stage"
    stage_dir.mkdir()
    return stage_dir


def write_staged_file(root, path, *vendor_ids):
    return write_file(
        root / path,
        [make_source_row(vendorID=str(vendor_id)) for vendor_id in vendor_ids],
    )


def read_vendor_ids(lake):
    return sorted(row.vendor_id for row in lake[BRONZE_TRIPS].read().collect())


def test_listing_returns_path_size_and_modification_time(spark, root):
    file = write_staged_file(root, JANUARY_FILE, 1)
    os.utime(file, (0, parse_timestamp("2019-02-01 17:00:00+00:00").timestamp()))
    write_staged_file(root, "yellow/puYear=2019/puMonth=10/trips.parquet", 2)
    write_staged_file(root, f"{JANUARY_FILE}.tmp", 3)
    empty_file = file.with_name("_empty.parquet")
    empty_file.touch()
    os.utime(empty_file, (0, 60))
    listing_df = FolderStage(spark, str(root)).files(JANUARY_PATTERN)
    assert_same_rows(
        listing_df.select("file_path", "size_bytes", "last_modified"),
        [
            (JANUARY_FILE, file.stat().st_size, parse_timestamp("2019-02-01 17:00")),
            (str(empty_file.relative_to(root)), 0, parse_timestamp("1970-01-01 00:01")),
        ],
    )


def test_read_ignores_files_added_after_inspection(spark, root):
    stage = FolderStage(spark, str(root))
    write_staged_file(root, f"{MARCH_PARTITION}/listed.parquet", 1)
    inspected_df = materialize(stage.inspect(stage.files()), "test")
    write_staged_file(root, f"{MARCH_PARTITION}/late.parquet", 2)
    [source_df] = stage.read(inspected_df)
    assert source_df.select("vendorID").collect() == [("1",)]


def test_corrupt_row_group_fails_entire_file(spark, root):
    file = write_staged_file(root, JANUARY_FILE, *range(6))
    pq.write_table(pq.ParquetFile(file).read(), file, row_group_size=1)
    page_offset = pq.ParquetFile(file).metadata.row_group(4).column(0).data_page_offset
    # Simulate corruption by overwriting the start of a data page.
    with file.open("r+b") as handle:
        handle.seek(page_offset)
        handle.write(b"\xff" * 16)
    stage = FolderStage(spark, str(root))
    [file_metadata] = stage.inspect(stage.files()).collect()
    assert file_metadata.problem.startswith("unreadable data pages")
    assert file_metadata.layout is None and file_metadata.row_count is None


def test_full_load_filters_by_path_skips_invalid_rows_and_overwrites_bronze(
    spark, lake, root
):
    write_staged_file(root, JANUARY_FILE, 1, "n/a", "2.5", 1)
    write_staged_file(root, f"{MARCH_PARTITION}/odd [name] {{a,b}} 100%+*.parquet", 4)
    out_of_period_row = make_source_row(
        vendorID="5", tpepPickupDateTime=parse_timestamp("2008-12-31 23:00")
    )
    write_file(root / MARCH_PARTITION / "stray.parquet", [out_of_period_row])
    for ignored_path in (
        "puYear=2018/a.parquet",
        f"{MARCH_PARTITION}/a.parquet.tmp",
        f"{MARCH_PARTITION}/a.PARQUET",
    ):
        write_staged_file(root, ignored_path, 9)
    for _ in range(2):
        result = load_stage(lake, FolderStage(spark, str(root)))
    assert result.row_count == 5 and read_vendor_ids(lake) == [1, 1, 3, 4, 5]
    assert result.rows.dtypes == list(BRONZE_TRIPS.columns.items())
    [load_timestamp] = {row.load_timestamp for row in result.rows.collect()}
    assert load_timestamp is not None


def test_empty_stage_produces_empty_table(spark, lake, root):
    assert load_stage(lake, FolderStage(spark, str(root))).row_count == 0
    assert read_vendor_ids(lake) == []


def test_missing_stage_raises_and_leaves_bronze_unchanged(spark, lake, root):
    write_staged_file(root, JANUARY_FILE, 1)
    load_stage(lake, FolderStage(spark, str(root)))
    with pytest.raises(FileNotFoundError, match="misspelt"):
        load_stage(lake, FolderStage(spark, str(root / "misspelt")))
    assert read_vendor_ids(lake) == [1]


def test_load_normalizes_files_with_different_schemas(spark, lake, root):
    pickup = make_trip()[PICKUP]
    type_overrides = {
        "passengerCount": "double",
        "tpepPickupDateTime": "string",
        "vendorID": "int",
    }
    tz_aware_schema = SOURCE_SCHEMA | {"tpepPickupDateTime": "timestamp"}
    schema_without_tax = {
        name: sql_type for name, sql_type in SOURCE_SCHEMA.items() if name != "mtaTax"
    }
    write_file(root / MARCH_PARTITION / "a.parquet", [make_source_row()])
    write_file(
        root / MARCH_PARTITION / "b.parquet",
        [
            make_source_row(
                passengerCount=count, tpepPickupDateTime=str(pickup), vendorID=1
            )
            for count in (nan, 1.0)
        ],
        SOURCE_SCHEMA | type_overrides,
    )
    utc_pickup = pickup.replace(tzinfo=timezone.utc)
    write_file(
        root / MARCH_PARTITION / "c.parquet",
        [make_source_row(tpepPickupDateTime=utc_pickup)],
        tz_aware_schema,
    )
    write_file(
        root / MARCH_PARTITION / "d.parquet",
        [make_source_row(pool=True)],
        schema_without_tax | {"pool": "boolean"},
    )

    result = load_stage(lake, FolderStage(spark, str(root)), lineage=True)

    def make_expected_row(name, row_index, **overrides):
        return (
            f"{MARCH_PARTITION}/{name}.parquet",
            row_index,
            *map(make_trip(**overrides).get, TRIP_COLUMNS),
        )

    assert_same_rows(
        result.rows.drop("load_timestamp"),
        [
            make_expected_row("a", 0),
            make_expected_row("b", 1),
            make_expected_row("c", 0),
            make_expected_row("d", 0, mta_tax=None),
        ],
    )


def test_load_handles_timestamp_encodings_and_ignores_unknown_columns(
    spark, lake, root
):
    def write_timestamp_file(name, column_type, *timestamps, **options):
        rows = [
            {"tpepPickupDateTime": timestamp, "received": 1} for timestamp in timestamps
        ]
        schema = {"tpepPickupDateTime": column_type, "received": "nanos"}
        write_file(root / MARCH_PARTITION / f"{name}.parquet", rows, schema, **options)

    write_timestamp_file("nanos", "nanos", -1, 1_999, None)
    write_timestamp_file("seconds", "int", 60)
    write_timestamp_file("micros", "bigint", 253_402_300_799_999_999, 2**62)
    write_timestamp_file("no unit", "bigint", 5)
    write_timestamp_file(
        "legacy",
        "timestamp_ntz",
        parse_timestamp("2019-03-10 02:30"),
        use_deprecated_int96_timestamps=True,
    )
    stage = FolderStage(
        spark, str(root), time_units={".*seconds.*": "s", ".*micros.*": "us"}
    )
    result = load_stage(lake, stage)
    expected = [
        "1969-12-31 23:59:59.999999",
        "1970-01-01 00:00:00.000001",
        "1970-01-01 00:01",
    ]
    expected += ["9999-12-31 23:59:59.999999", "2019-03-10 02:30"]
    assert_same_rows(
        result.rows.select(PICKUP), zip([None, *map(parse_timestamp, expected)])
    )
    assert_same_rows(
        result.files.filter("outcome = 'FAILED'").select("file_path", "problem"),
        [(f"{MARCH_PARTITION}/no unit.parquet", "all rows rejected")],
    )


def test_corrupt_files_are_logged_and_skipped_entirely(spark, lake, root, caplog):
    # Simulate corruption: empty or truncate a file, or overwrite its footer or a later row group.
    valid_bytes = write_staged_file(
        root, f"{MARCH_PARTITION}/sound.parquet", 1, 2
    ).read_bytes()
    (root / MARCH_PARTITION / "empty.parquet").write_bytes(b"")
    (root / MARCH_PARTITION / "cut.parquet").write_bytes(valid_bytes[:200])
    (root / MARCH_PARTITION / "footer.parquet").write_bytes(
        valid_bytes[:-4000] + b"\xff" * 3992 + valid_bytes[-8:]
    )
    write_file(root / MARCH_PARTITION / "no rows.parquet", [])
    write_staged_file(root, f"{MARCH_PARTITION}/_hidden.parquet", 3)
    rows = [
        make_source_row(vendorID="7", storeAndFwdFlag=flag)
        for flag in ("N", "N", "marked")
    ]
    options = {"row_group_size": 2, "compression": "none", "use_dictionary": False}
    corrupt_page_file = write_file(
        root / MARCH_PARTITION / "pages.parquet", rows, **options
    )
    content = bytearray(corrupt_page_file.read_bytes())
    marker_offset = content.index(b"marked")
    content[marker_offset - 30 : marker_offset] = b"\xff" * 30
    corrupt_page_file.write_bytes(content)

    result = load_stage(lake, FolderStage(spark, str(root)), lineage=True)

    failed_paths = [
        f"{MARCH_PARTITION}/{name}.parquet"
        for name in ("empty", "cut", "footer", "_hidden", "pages")
    ]
    assert_same_rows(
        result.files.select("file_path", "outcome", "rows_loaded"),
        [
            (f"{MARCH_PARTITION}/sound.parquet", "LOADED", 2),
            (f"{MARCH_PARTITION}/no rows.parquet", "LOADED", 0),
            *((path, "FAILED", 0) for path in failed_paths),
        ],
    )
    assert all(path in caplog.text for path in failed_paths)


def test_quarantine_preserves_full_rejected_rows(spark, lake, root):
    invalid_row = make_source_row(vendorID=" n/a", paymentType="9" * 30, tipAmount=None)
    write_file(root / JANUARY_FILE, [make_source_row(), invalid_row])
    load_stage(lake, FolderStage(spark, str(root)), quarantine=True)
    [quarantined_row] = read_quarantined_rows(lake).collect()
    assert quarantined_row.record.toPython() == invalid_row | {
        "file_path": JANUARY_FILE,
        "file_row": 1,
    }
    assert_same_rows(
        extract_invalid_values(read_quarantined_rows(lake)),
        [
            (JANUARY_FILE, 1, "vendorID", " n/a", "not_a_number"),
            (JANUARY_FILE, 1, "paymentType", "9" * 30, "out_of_range"),
        ],
    )


def test_every_record_is_either_loaded_or_quarantined(spark, lake):
    # The last three records are deliberately invalid.
    json_records = [
        record(vendorID="2.5"),
        "{}",
        record(extra=True),
        record() + "]",
        None,
    ]
    rows = [
        {"file_path": JANUARY_FILE, "file_row": row_index, "record_json": record_json}
        for row_index, record_json in enumerate(json_records)
    ]
    assert (
        load_records(
            lake,
            make_dataframe(spark, rows, EXPORT_SCHEMAS["staged_records"]),
            quarantine=True,
        )
        == 2
    )
    assert_same_rows(lake[BRONZE_TRIPS].read().select("vendor_id"), [(3,), (None,)])
    assert_same_rows(
        read_quarantined_rows(lake).selectExpr("string(record)", "errors[0].reason"),
        zip(json_records[2:], ["not_a_number", "not_an_object", "not_an_object"]),
    )


def test_incremental_load_processes_only_new_replaced_and_failed_files(
    spark, lake, root
):
    stage = FolderStage(spark, str(root))
    write_staged_file(root, f"{MARCH_PARTITION}/kept.parquet", 1)
    write_staged_file(root, f"{MARCH_PARTITION}/replaced.parquet", 2)
    (root / MARCH_PARTITION / "broken.parquet").write_bytes(b"corrupted on purpose")
    load_stage(lake, stage)
    write_staged_file(root, f"{MARCH_PARTITION}/replaced.parquet", 3, 3)
    write_staged_file(root, f"{MARCH_PARTITION}/new.parquet", 4)

    result = load_new_files(lake, stage)

    assert_same_rows(
        result.files.select("file_path", "reason", "rows_loaded"),
        [
            (f"{MARCH_PARTITION}/replaced.parquet", "replaced", 2),
            (f"{MARCH_PARTITION}/new.parquet", "new", 1),
            (f"{MARCH_PARTITION}/broken.parquet", "retry", 0),
        ],
    )
    assert load_new_files(lake, stage).row_count == 0
    assert read_vendor_ids(lake) == [1, 2, 3, 3, 4]


def test_file_with_unchanged_content_is_not_reloaded(spark, lake, root):
    stage = FolderStage(spark, str(root))
    file = write_staged_file(root, JANUARY_FILE, 1, 2)
    load_new_files(lake, stage)
    file.write_bytes(file.read_bytes())
    os.utime(file, (0, 10**9))
    assert load_new_files(lake, stage).row_count == 0
    log_writes = lake[LOAD_LOG].writes()
    load_new_files(lake, stage)
    assert read_vendor_ids(lake) == [1, 2] and lake[LOAD_LOG].writes() == log_writes


def test_imported_history_persists_across_loads(spark, lake, root):
    stage = FolderStage(spark, str(root))
    file = write_staged_file(root, JANUARY_FILE, 1)
    attempt = {
        "file_path": JANUARY_FILE,
        "content_hash": hashlib.md5(file.read_bytes()).hexdigest(),
        "attempted_at": parse_timestamp("2019-02-01"),
        "outcome": "LOADED",
    }
    load_new_files(
        lake,
        stage,
        earlier_history=make_dataframe(
            spark, [attempt], EXPORT_SCHEMAS["load_history"]
        ),
    )
    write_staged_file(root, f"{MARCH_PARTITION}/new.parquet", 2)
    load_new_files(lake, stage)
    assert read_vendor_ids(lake) == [2]


@pytest.mark.parametrize("table", [LOAD_LOG, LOAD_REJECTS, BRONZE_TRIPS], ids=str)
def test_retry_after_crash_loads_each_file_exactly_once(
    spark, lake, root, stop_before, table
):
    stage = FolderStage(spark, str(root))
    write_staged_file(root, f"{MARCH_PARTITION}/a.parquet", 1, "bad")
    stop_before(table)
    with pytest.raises(OSError, match="simulated stop"):
        load_new_files(lake, stage, quarantine=True)
    write_staged_file(root, f"{MARCH_PARTITION}/b.parquet", 2)
    load_new_files(lake, stage, quarantine=True)
    assert read_vendor_ids(lake) == [1, 2]
    assert load_history(lake).count() == 2 and read_quarantined_rows(lake).count() == 1
