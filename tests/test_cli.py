"""End-to-end tests that run CLI commands in sequence against a lakehouse."""

import json

import pytest

from farehouse import tables
from farehouse.cli import main
from farehouse.reports import REPORTS, STAGE_REPORTS
from farehouse.sources.exports import EXPORT_SCHEMAS
from tests.builders import JANUARY_FILE, record, make_source_row, write_file


def write_staged_file(stage_dir, path, fares):
    write_file(
        stage_dir / path,
        [make_source_row(fareAmount=fare, tripDistance=fare / 4) for fare in fares],
    )


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory):
    """Run the full pipeline and an update, then return the --stage and --target arguments."""
    base_dir = tmp_path_factory.mktemp("cli")
    stage_args = ["--stage", str(base_dir / "stage")]
    target_args = ["--target", str(base_dir / "lake")]
    write_staged_file(base_dir / "stage", JANUARY_FILE, [8.0, 12.0, 0.0])
    assert main(["run", *stage_args, *target_args]) == 0
    write_staged_file(base_dir / "stage", "puYear=2019/late.parquet", [16.0, 20.0])
    assert main(["update", *stage_args, *target_args]) == 0
    return stage_args, target_args


def test_dashboard_prints_json(places, capsys):
    assert main(["dashboard", *places[1]]) == 0
    dashboard = json.loads(capsys.readouterr().out)
    assert [
        (day["day_name"], day["total_trips"]) for day in dashboard["daily_table"]
    ] == [("Sunday", 4)]
    assert dashboard["headline_figures"][0]["avg_fare_text"] == "$14.00"
    assert dashboard["model_card"][0]["r2_score"] is None


def test_sql_resolves_tables_by_name(spark, places, tmp_path):
    query = "SELECT (SELECT count(*) FROM bronze.trips) AS b, count(*) AS s FROM silver.trips"
    assert main(["sql", *places[1], query, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(5, 4)]


def test_superseded_lists_only_replaced_writes(places, capsys):
    assert main(["superseded", *places[1]]) == 0
    output = capsys.readouterr().out
    assert "hourly_trip_metrics/00000001" in output
    assert "/00000002" not in output and "/trips/" not in output


def test_listing_and_reconciliation(places, capsys):
    stage_args, target_args = places
    assert main(["list", *stage_args]) == 0
    assert JANUARY_FILE in capsys.readouterr().out
    assert main(["reconcile", *stage_args, *target_args]) == 0
    assert main(["reconcile", *stage_args, *target_args, "--pattern", ".*late.*"]) == 1
    assert "staged has 5 trips" in capsys.readouterr().err


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_the_stored_tables(places, capsys, name):
    assert main(["report", name, *places[1]]) == 0
    assert capsys.readouterr().out.startswith("+-")


@pytest.mark.parametrize("name", STAGE_REPORTS)
def test_every_audit_runs_on_the_stage(places, capsys, name):
    assert main(["audit", name, *places[0]]) == 0
    assert capsys.readouterr().out.startswith("+-")


def test_pipeline_steps_run_individually(lake, tmp_path, capsys):
    target_args = ["--target", lake.root]
    assert main(["refresh", *target_args]) == 1
    assert "bronze.trips has not been written" in capsys.readouterr().err
    rows = [{"file_path": JANUARY_FILE, "file_row": 0, "record_json": record()}]
    records_path = write_file(
        tmp_path / "records.parquet", rows, EXPORT_SCHEMAS["staged_records"]
    )
    write_staged_file(tmp_path / "stage", JANUARY_FILE, [8.0, 12.0])
    for command in (
        ["load-records", str(records_path)],
        [
            "load",
            "--only-new",
            "--stage",
            str(tmp_path / "stage"),
            "--inspect",
            "footers",
        ],
        ["refresh"],
        ["train", "--sample-size", "0"],
        ["compact"],
        ["retract"],
        ["promote"],
        ["score"],
    ):
        assert main([*command, *target_args]) == 0
    assert lake[tables.SCORED_TRIPS].read().count() == 3


def test_chained_streams_propagate_from_stage_to_silver(lake, tmp_path):
    target_args = ["--target", lake.root]
    write_staged_file(tmp_path / "stage", JANUARY_FILE, [8.0, 8.0, 0.0])
    assert (
        main(
            ["stream-stage", "bronze", "--stage", str(tmp_path / "stage"), *target_args]
        )
        == 0
    )
    assert main(["stream-bronze", "silver", "trips-once", *target_args]) == 0
    output_tables = (
        tables.SILVER_TRIPS,
        tables.SILVER_QUARANTINE,
        tables.DISTINCT_TRIPS,
    )
    assert [lake[spec].read().count() for spec in output_tables] == [2, 1, 2]
