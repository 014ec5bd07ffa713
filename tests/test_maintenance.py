"""Tests for backfills, retractions, compaction, model promotion and catalog views on small data."""

from datetime import date
from math import nan

import pytest

from farehouse import tables
from farehouse.plans.bronze.load import load_stage
from farehouse.plans.fares.model import get_latest_model
from farehouse.plans.fares.promotion import promote_if_better
from farehouse.plans.gold.metrics import (
    HOURLY,
    PAYMENT,
    GoldConflictError,
    merge_into_gold,
)
from farehouse.plans.medallion.backfill import BackfillConflictError, backfill_month
from farehouse.plans.medallion.retraction import retract_replaced_files
from farehouse.plans.medallion.run import update
from farehouse.plans.silver import compaction
from farehouse.plans.silver.clean import (
    append_to_silver,
    clean_trips,
    with_time_features,
)
from farehouse.plans.silver.compaction import (
    CompactionError,
    compact,
    summarize_files_by_month,
    read_month,
)
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.stage import FolderStage
from tests.builders import (
    JANUARY_FILE,
    parse_timestamp,
    make_edge_case_trips,
    make_dataframe,
    make_source_row,
    make_trip,
    write_file,
)
from tests.compare import assert_same_rows, rows_of
from tests.task_sizes import record_max_partition_sizes, count_rows_read

FEBRUARY_FILE = JANUARY_FILE.replace("puMonth=1", "puMonth=2")


@pytest.fixture
def stage(spark, tmp_path):
    return FolderStage(spark, str(tmp_path / "stage"))


@pytest.fixture
def deliver(tmp_path):
    def write_staged_file(path, *fares, **overrides):
        rows = [make_source_row(fareAmount=fare, **overrides) for fare in fares]
        write_file(tmp_path / "stage" / path, rows)

    return write_staged_file


def read_fares(table):
    return sorted(row.fare_amount for row in table.read().collect())


def test_backfill_replaces_only_target_month_even_after_failure(
    lake, stage, deliver, stop_before
):
    bronze = lake[tables.BRONZE_TRIPS]
    silver = lake[tables.SILVER_TRIPS]
    deliver(JANUARY_FILE, 1.0)
    deliver(FEBRUARY_FILE, 2.0, 0.0)
    for month in (1, 2):
        backfill_month(lake, stage, 2019, month)
    february_writes = bronze.writes()[1], silver.writes()[1]
    deliver(JANUARY_FILE, 3.0, 3.0)
    stop_before(tables.SILVER_TRIPS)
    with pytest.raises(OSError, match="simulated stop"):
        backfill_month(lake, stage, 2019, 1)
    backfill_month(lake, stage, 2019, 1)
    assert (read_fares(bronze), read_fares(silver)) == ([0, 2, 3, 3], [2, 3, 3])
    assert (bronze.writes()[1], silver.writes()[1]) == february_writes


def test_backfill_rejects_month_ingested_by_full_load(lake, stage, deliver):
    deliver(JANUARY_FILE, 1.0)
    load_stage(lake, stage)
    with pytest.raises(BackfillConflictError, match="2019-01"):
        backfill_month(lake, stage, 2019, 1)


def test_retraction_resumes_after_failure_and_updates_catalog_views(
    spark, tmp_path, stage, deliver, stop_before
):
    def read_payment_metrics():
        view_df = spark.table("live_gold.payment_type_metrics")
        return view_df.select("payment_type", "total_trips", "total_revenue")

    lake = Lakehouse(spark, str(tmp_path / "lake"), catalog_prefix="live_")
    deliver(JANUARY_FILE, 5.0, 6.0, totalAmount=nan, paymentType="2")
    deliver(FEBRUARY_FILE, 5.0)
    update(lake, stage, train=False)
    deliver(JANUARY_FILE, 5.0)
    update(lake, stage, train=False)
    assert_same_rows(read_payment_metrics(), [(1, 2, 26.6), (2, 2, nan)])

    unaffected_write = lake[tables.SILVER_TRIPS].writes()[1]
    stop_before(tables.TRIP_TOTALS)
    with pytest.raises(OSError, match="simulated stop"):
        retract_replaced_files(lake)
    retract_replaced_files(lake)
    written_before_rerun = set(lake.written)
    retract_replaced_files(lake)

    assert (
        lake.written == written_before_rerun
        and lake[tables.SILVER_TRIPS].writes()[1] == unaffected_write
    )
    assert_same_rows(
        lake[tables.RETRACTED_LOADS].read().drop("load_id"), [(JANUARY_FILE, 2)]
    )
    lake[PAYMENT.spec].remove_own_superseded()
    assert_same_rows(read_payment_metrics(), [(1, 2, 26.6)])
    assert spark.table("live_bronze.trips").columns == list(tables.BRONZE_TRIPS.columns)
    assert read_fares(lake[tables.BRONZE_TRIPS]) == [5, 5]


def test_cleanup_removes_only_folders_from_current_run(spark, lake):
    lake[tables.BRONZE_TRIPS].replace(make_dataframe(spark, [make_trip()]))
    bronze = Lakehouse(spark, lake.root)[tables.BRONZE_TRIPS]
    for _ in range(2):
        bronze.replace(make_dataframe(spark, [make_trip()]))
    bronze.remove_own_superseded()
    assert bronze.superseded_folders() == [f"{bronze.location}/00000001-replace-full"]


def test_merge_rejects_independently_rebuilt_gold_table(spark, lake):
    HOURLY.rebuild(lake, clean_trips(make_dataframe(spark, [make_trip()] * 5)))
    with pytest.raises(GoldConflictError, match="hourly_trip_metrics"):
        merge_into_gold(
            lake, clean_trips(make_dataframe(spark, [make_trip()])), "sixth"
        )
    assert HOURLY.read(lake).first().total_trips == 5


def test_compaction_preserves_rows_and_splits_only_large_months(
    spark, lake, stop_before
):
    silver = lake[tables.SILVER_TRIPS]
    for label in ("first", "second"):
        trips_df = make_dataframe(
            spark,
            [make_trip()] * 200
            + [make_trip("2019-02-01 00:00"), make_trip("1969-12-31 23:50")],
        )
        append_to_silver(lake, trips_df.coalesce(1), label)
    original_rows = rows_of(silver.read())
    stop_before(tables.SILVER_TRIPS)
    with pytest.raises(OSError, match="simulated stop"):
        compact(silver)
    assert_same_rows(silver.read(), original_rows)

    assert compact(silver, file_bytes=3_000) and not compact(silver)
    assert_same_rows(silver.read(), original_rows)
    file_counts = {
        row.pickup_month.month: row.data_files
        for row in summarize_files_by_month(silver).collect()
    }
    assert file_counts[1] > 1 and file_counts[2] == file_counts[12] == 1
    february_df = read_month(silver, date(2019, 2, 14))
    assert february_df.count() == 2 and len(february_df.inputFiles()) == 1
    assert read_month(silver, date(2019, 3, 1)).isEmpty()


def test_compaction_writes_large_file_without_single_task_sort(
    spark, lake, monkeypatch
):
    silver = lake[tables.SILVER_TRIPS]
    pickup_times = [
        f"2019-01-{day:02} {hour:02}:00" for day in range(1, 31) for hour in range(20)
    ]
    append_to_silver(
        lake,
        make_dataframe(spark, [*map(make_trip, pickup_times), *[make_trip()] * 400]),
        "first",
    )
    original_rows = rows_of(silver.read())
    monkeypatch.setattr(compaction, "RUN_ROWS", 40, raising=False)
    max_partition_sizes = record_max_partition_sizes(
        spark, monkeypatch, "sortWithinPartitions", "fare_amount"
    )

    assert compact(silver)
    assert 0 < max(max_partition_sizes) <= 80
    assert_same_rows(silver.read(), original_rows)
    assert_same_rows(
        summarize_files_by_month(silver).select("total_trips", "data_files"),
        [(1_000, 1)],
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_reads_old_files_twice_and_new_files_once(spark, lake):
    append_to_silver(
        lake,
        make_dataframe(spark, [make_trip(), make_trip("2019-02-01 00:00")] * 500),
        "first",
    )
    assert (
        3_000
        <= count_rows_read(spark, lambda: compact(lake[tables.SILVER_TRIPS]))
        < 3_100
    )


def test_compaction_preserves_duplicates_and_null_pickup_times(spark, lake):
    silver = lake[tables.SILVER_TRIPS]
    rows = [*make_edge_case_trips(), make_trip() | {"tpep_pickup_datetime": None}]
    for label, batch in {"first": rows, "empty": [], "again": rows}.items():
        silver.append(with_time_features(make_dataframe(spark, batch)), label)
    original_rows = rows_of(silver.read())

    assert compact(silver)
    assert_same_rows(silver.read(), original_rows)
    file_counts = {
        row.pickup_month: row.data_files
        for row in summarize_files_by_month(silver).collect()
    }
    assert None in file_counts and set(file_counts.values()) == {1}


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("fare_amount > 1"),
        lambda df: df.union(df),
        lambda df: df.replace(1.0, 2.0, "fare_amount"),
    ],
    ids=["lost", "doubled", "one lost and one doubled"],
)
def test_compaction_leaves_table_unchanged_on_row_mismatch(
    spark, lake, monkeypatch, spoil
):
    silver = lake[tables.SILVER_TRIPS]
    append_to_silver(
        lake,
        make_dataframe(spark, [make_trip(fare_amount=1.0), make_trip(fare_amount=2.0)]),
        "first",
    )
    original_prepare = silver.prepare
    monkeypatch.setattr(
        silver, "prepare", lambda df, *args: original_prepare(spoil(df), *args)
    )
    with pytest.raises(CompactionError):
        compact(silver)
    assert read_fares(silver) == [1.0, 2.0]


def test_compaction_handles_empty_table(spark, lake):
    silver = lake[tables.SILVER_TRIPS]
    append_to_silver(lake, make_dataframe(spark, []), "first")
    assert compact(silver) and silver.read().isEmpty()


@pytest.mark.parametrize(
    ("saved_fare", "winner", "model_id"),
    [(20.0, "candidate", 8), (14.0, "incumbent", 7)],
)
def test_promotion_saves_only_better_candidate_and_is_idempotent(
    spark, lake, saved_fare, winner, model_id
):
    incumbent_row = dict(
        zip(tables.FARE_MODELS.columns, [7, "flat", "[]", saved_fare, "{}"])
    )
    models = lake[tables.FARE_MODELS]
    models.replace(make_dataframe(spark, [incumbent_row], tables.FARE_MODELS.columns))
    bronze_df = make_dataframe(
        spark,
        [
            make_trip(),
            make_trip(),
            make_trip(fare_amount=12.0, load_timestamp=parse_timestamp("2019-02-01")),
        ],
    )
    for _ in range(2):
        decision_df = promote_if_better(lake, bronze_df)
    assert_same_rows(
        decision_df.select(
            "model_role", "training_rows", "test_rows", "mae", "r2_score", "is_current"
        ),
        [
            ("candidate", 2, 1, 2.0, None, winner == "candidate"),
            ("incumbent", None, 1, saved_fare - 12, None, winner == "incumbent"),
        ],
    )
    latest_model = get_latest_model(models.read())
    assert (latest_model.model_id, latest_model.parameters[0]) == (
        model_id,
        10.0 if model_id == 8 else 14.0,
    )


def test_promotion_is_skipped_with_single_load(spark, lake):
    assert promote_if_better(lake, make_dataframe(spark, [make_trip()])).isEmpty()
