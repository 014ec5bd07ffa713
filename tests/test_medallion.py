import pytest

from farehouse import tables
from farehouse.plans.bronze.load import read_staged_by_schema
from farehouse.plans.gold.metrics import PAYMENT
from farehouse.plans.medallion import run
from farehouse.plans.medallion.reconciliation import ReconciliationError, reconcile
from farehouse.plans.silver.clean import append_to_silver
from farehouse.sources.stage import FolderStage
from tests.builders import make_dataframe, make_source_row, make_trip, write_file
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that stages a file of five trips: three valid, one invalid, one malformed."""

    def write_staged_file(name, payment_type):
        rows = [
            make_source_row(paymentType=payment_type, fareAmount=fare)
            for fare in (8.0, 9.0, 13.0, 0.0)
        ]
        path = tmp_path / "stage" / "puYear=2019" / f"{name}.parquet"
        write_file(path, [*rows, make_source_row(vendorID="n/a")])

    return write_staged_file


@pytest.fixture
def stage(spark, tmp_path, deliver):
    deliver("first", "1")
    return FolderStage(spark, str(tmp_path / "stage"))


def get_writes_by_table(lake):
    return {str(spec): lake[spec].writes() for spec in tables.ALL_TABLES}


def run_reconciliation(lake, stage):
    return reconcile(lake, read_staged_by_schema(stage, stage.inspect(stage.files())))


def test_full_rerun_keeps_counts_and_replaces_all_tables_except_load_log(lake, stage):
    expected = [
        ("bronze", 4),
        ("silver", 3),
        ("hourly_trip_metrics", 1),
        ("daily_trip_metrics", 1),
        ("payment_type_metrics", 1),
        ("taxi_predictions", 1),
        ("model_metrics", 1),
    ]
    assert_same_rows(run.run_pipeline(lake, stage), expected)
    first_run_writes = get_writes_by_table(lake)
    assert_same_rows(run.run_pipeline(lake, stage), expected)
    retained_tables = [
        name
        for name, writes in get_writes_by_table(lake).items()
        if set(writes) & set(first_run_writes[name])
    ]
    assert retained_tables == [str(tables.LOAD_LOG)]


@pytest.mark.parametrize(
    "table",
    [
        tables.SILVER_TRIPS,
        tables.TRIP_TOTALS,
        tables.DAILY_METRICS,
        tables.MODEL_METRICS,
    ],
    ids=str,
)
def test_update_resumes_from_failed_step(lake, stage, deliver, stop_before, table):
    train = table is tables.MODEL_METRICS
    run.update(lake, stage, train=False)
    deliver("second", "2")
    stop_before(table)
    with pytest.raises(OSError, match="simulated stop"):
        run.update(lake, stage, train=train)

    run.update(lake, stage, train=train)

    payments_df = PAYMENT.read(lake).select("payment_type", "total_trips", "avg_fare")
    assert rows_of(payments_df) == [(1, 3, 10.0), (2, 3, 10.0)]
    assert rows_of(lake[tables.DAILY_METRICS].read().select("total_trips")) == [(6,)]
    assert lake[tables.MODEL_METRICS].read_or_empty().count() == train
    writes_after_resume = get_writes_by_table(lake)
    assert [write.kind for write in writes_after_resume["silver.trips"]] == [
        "replace",
        "append",
    ]
    run.update(lake, stage, train=train)
    assert get_writes_by_table(lake) == writes_after_resume


def test_reconciliation_detects_out_of_band_append(spark, lake, stage):
    run.update(lake, stage, train=False)
    assert [row.trips for row in run_reconciliation(lake, stage).collect()] == [
        5,
        0,
        1,
        4,
        1,
        3,
        3,
        3,
        3,
    ]
    append_to_silver(lake, make_dataframe(spark, [make_trip()]), "on_the_side")
    error_pattern = r"bronze has 4 trips, but filtered \+ silver has 5"
    with pytest.raises(ReconciliationError, match=error_pattern):
        run_reconciliation(lake, stage)
