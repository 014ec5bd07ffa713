"""Command-line interface: ``python -m farehouse <command> ...``.

Configure Spark as usual, through ``spark-submit`` or ``spark-defaults.conf``.
"""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse import tables
from farehouse.functions.casts import TIME_UNITS
from farehouse.operators.scratch import cached
from farehouse.plans.bronze import load
from farehouse.plans.bronze.convert import convert_rows
from farehouse.plans.dashboard.datasets import build_dashboard
from farehouse.plans.fares import promotion, scoring, training
from farehouse.plans.gold.metrics import GoldConflictError
from farehouse.plans.medallion import backfill, retraction, run
from farehouse.plans.medallion.reconciliation import ReconciliationError, reconcile
from farehouse.plans.silver import compaction
from farehouse.reports import REPORTS, STAGE_REPORTS, ReportInputs
from farehouse.sources.catalog import publish_views
from farehouse.sources.lakehouse import Lakehouse, MissingTableError
from farehouse.sources.stage import ANY_PATH, FolderStage
from farehouse.streaming import clock_hours, fares, layers, trips_once
from farehouse.streaming.sinks import StreamConflictError, StreamRunner, await_all

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_HANDLED_ERRORS = (
    MissingTableError,
    ReconciliationError,
    StreamConflictError,
    GoldConflictError,
    backfill.BackfillConflictError,
    compaction.CompactionError,
)
_BRONZE_STREAMS = {
    "silver": layers.start_silver_clean,
    "trips-once": trips_once.start_trip_deduplication,
    "clock-hours": clock_hours.start_clock_hour_metrics,
    "late-trips": clock_hours.start_late_trips,
    "refit": fares.start_refit,
}
_MODEL_STREAMS = {
    "scoring": fares.start_scoring,
    "error-monitor": fares.start_error_monitor,
}

_OPTIONS = {
    "target": {"required": True, "help": "root folder of the three layers"},
    "stage": {"required": True, "help": "root folder of the staged Parquet files"},
    "inspect": {
        "choices": ["footers", "data"],
        "default": "data",
        "help": "how far files are checked for damage first (default: %(default)s)",
    },
    "time-unit": {
        "choices": list(TIME_UNITS),
        "help": "unit of times stored as plain integers",
    },
    "publish": {
        "action": "store_true",
        "help": "keep the tables current under their SQL names",
    },
    "year": {
        "type": int,
        "default": 2019,
        "help": "year folder (default: %(default)s)",
    },
    "month": {"type": int, "required": True, "help": "month folder, 1 to 12"},
    "parent": {
        "default": "yellow/",
        "help": "path above the year folders (default: %(default)s)",
    },
    "file-mb": {
        "type": int,
        "default": 256,
        "help": "target file size (default: %(default)s)",
    },
    "pattern": {
        "default": load.YEAR_PATTERN,
        "help": "regular expression for whole paths below the stage (default: %(default)s)",
    },
    "quarantine": {"action": "store_true", "help": "keep the rows that the load skips"},
    "only-new": {"action": "store_true", "help": "append the files that are due"},
    "no-training": {"action": "store_true", "help": "leave the fare model as it is"},
    "sample-size": {
        "type": int,
        "default": training.SAMPLE_SIZE,
        "help": "0 takes all trips",
    },
    "seed": {
        "type": int,
        "default": training.SEED,
        "help": "decides the sample and the split",
    },
    "models": {
        "help": "Parquet table of saved models (default: those of the lakehouse)"
    },
    "prefix": {"default": "", "help": "put this before the database names"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "files-per-batch": {
        "type": int,
        "help": "work off a backlog in steps of this many files",
    },
    "rows": {
        "type": int,
        "default": 50,
        "help": "rows to print (default: %(default)s)",
    },
    "output": {"help": "write the whole result to this new Parquet folder instead"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print or write its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("farehouse").getOrCreate()
    if spark.sparkContext.getCheckpointDir() is None and "target" in args:
        spark.sparkContext.setCheckpointDir(f"{args.target}/scratch")
    try:
        result = args.command(spark, args)
    except _HANDLED_ERRORS as error:
        print(f"farehouse: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def list_stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the staged files that match the pattern."""
    files = FolderStage(spark, args.stage).files(args.pattern)
    return files.select("file_path", "size_bytes", "last_modified").orderBy("file_path")


def audit_stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report on the staged files that match the pattern, without loading them."""
    return STAGE_REPORTS[args.name](
        convert_rows(_read_staged_rows(spark, args, args.pattern))
    )


def load_bronze(spark: SparkSession, args: Arguments) -> None:
    """Load staged files into bronze."""
    job = load.load_new_files if args.only_new else load.load_stage
    job(
        _lake(spark, args),
        _build_stage(spark, args),
        args.pattern,
        quarantine=args.quarantine,
    )


def load_records(spark: SparkSession, args: Arguments) -> None:
    """Overwrite bronze with JSON records that have no fixed schema."""
    records = spark.read.parquet(args.records)
    load.load_records(
        _lake(spark, args), records, args.pattern, quarantine=args.quarantine
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver and the gold metric tables from bronze."""
    run.rebuild_silver_and_gold(_lake(spark, args))


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the fare model on silver; store its predictions and metrics."""
    lake = _lake(spark, args)
    training.train_fare_model(
        lake, sample_size=args.sample_size or None, seed=args.seed
    )
    return lake[tables.MODEL_METRICS].read()


def score(spark: SparkSession, args: Arguments) -> None:
    """Score all silver trips with the latest model."""
    lake = _lake(spark, args)
    scoring.score_trips(
        lake,
        lake[tables.SILVER_TRIPS].read(),
        _build_report_inputs(lake, args).models(),
    )


def run_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline from staged files to the fare model, overwriting every table."""
    lake = _lake(spark, args)
    stage = _build_stage(spark, args)
    return run.run_pipeline(lake, stage, args.pattern, quarantine=args.quarantine)


def update(spark: SparkSession, args: Arguments) -> None:
    """Incrementally process new files through all layers, or resume an interrupted run."""
    lake = _lake(spark, args)
    stage = _build_stage(spark, args)
    run.update(
        lake,
        stage,
        args.pattern,
        quarantine=args.quarantine,
        train=not args.no_training,
    )


def backfill_month(spark: SparkSession, args: Arguments) -> None:
    """Backfill one month directory into bronze and silver, replacing any earlier backfill of it."""
    lake = _lake(spark, args)
    stage = _build_stage(spark, args)
    backfill.backfill_month(lake, stage, args.year, args.month, args.parent)


def retract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retract rows loaded from superseded file versions from bronze, silver and gold."""
    lake = _lake(spark, args)
    retraction.retract_replaced_files(lake)
    return retraction.build_retraction_report(lake).orderBy("table_name", "group_key")


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact silver into a few large files per pickup month."""
    silver = _lake(spark, args)[tables.SILVER_TRIPS]
    compaction.compact(silver, args.file_mb << 20)
    return compaction.summarize_files_by_month(silver).orderBy("pickup_month")


def promote(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain the fare model and promote it if it has a lower error on the latest load."""
    lake = _lake(spark, args)
    return promotion.promote_if_better(lake, lake[tables.BRONZE_TRIPS].read())


def reconcile_layers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile staged row counts and dollar amounts across layers; fail on a mismatch."""
    return reconcile(
        _lake(spark, args), _read_staged_rows(spark, args, ANY_PATH), args.pattern
    )


def export_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Print the dashboard's datasets as one JSON object."""
    datasets = build_dashboard(_lake(spark, args))
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    payload = {
        name: [
            json.loads(row_json)
            for (row_json,) in dataset.selectExpr(json_expr).collect()
        ]
        for name, dataset in datasets.items()
    }
    print(json.dumps(payload))


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the reports on the stored tables."""
    return REPORTS[args.name](_build_report_inputs(_lake(spark, args), args))


def run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the tables as bronze.*, silver.* and gold.* views, and run a query."""
    publish_views(_lake(spark, args), tables.ALL_TABLES, args.prefix)
    return spark.sql(args.query)


def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the directories of superseded and aborted writes, which are eligible for cleanup."""
    lake = _lake(spark, args)
    for spec in tables.ALL_TABLES:
        for folder in lake[spec].superseded_folders():
            print(folder)


def stream_stage(spark: SparkSession, args: Arguments) -> None:
    """Stream newly staged files into bronze, or directly into the gold tables."""
    stage = _build_stage(spark, args)
    runner = StreamRunner(_lake(spark, args), args.every)
    source_args = args.pattern, args.files_per_batch
    start_funcs = {
        "bronze": layers.start_bronze_load,
        "stage-to-gold": layers.start_files_to_gold,
    }
    await_all(*(start_funcs[name](runner, stage, *source_args) for name in args.names))


def stream_bronze(spark: SparkSession, args: Arguments) -> None:
    """Run streaming queries on rows appended to bronze."""
    lake = _lake(spark, args)
    runner = StreamRunner(lake, args.every)
    bronze = runner.follow(tables.BRONZE_TRIPS, args.files_per_batch)
    await_all(
        *(
            (
                _BRONZE_STREAMS[name](runner, bronze)
                if name in _BRONZE_STREAMS
                else _MODEL_STREAMS[name](
                    runner, bronze, _build_report_inputs(lake, args).models()
                )
            )
            for name in args.names
        )
    )


def _lake(spark: SparkSession, args: Arguments) -> Lakehouse:
    return Lakehouse(spark, args.target, args.prefix if args.publish else None)


def _build_stage(spark: SparkSession, args: Arguments) -> FolderStage:
    units = {ANY_PATH: args.time_unit} if args.time_unit else None
    return FolderStage(
        spark, args.stage, verify=args.inspect == "data", time_units=units
    )


def _read_staged_rows(
    spark: SparkSession, args: Arguments, pattern: str
) -> list[DataFrame]:
    stage = _build_stage(spark, args)
    with cached(stage.inspect(stage.files(pattern))) as inspected_files:
        return load.read_staged_by_schema(stage, inspected_files)


def _build_report_inputs(lake: Lakehouse, args: Arguments) -> ReportInputs:
    return ReportInputs(lake, args.models)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farehouse", description="Cab-trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (
            (*options, "publish", "prefix") if "target" in options else options
        ):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    stage_opts = ("stage", "inspect", "time-unit", "pattern")
    output_opts = ("rows", "output")
    add_command("run", run_all, "target", *stage_opts, "quarantine", *output_opts)
    add_command("update", update, "target", *stage_opts, "quarantine", "no-training")
    add_command("list", list_stage, "stage", "pattern", *output_opts)
    add_command("audit", audit_stage, *stage_opts, *output_opts).add_argument(
        "name", choices=STAGE_REPORTS
    )
    add_command("load", load_bronze, "target", *stage_opts, "quarantine", "only-new")
    records_parser = add_command(
        "load-records", load_records, "target", "pattern", "quarantine"
    )
    records_parser.add_argument(
        "records", help="Parquet table of file_path, file_row and record_json"
    )
    add_command(
        "backfill", backfill_month, "target", *stage_opts[:3], "year", "month", "parent"
    )
    add_command("retract", retract, "target", *output_opts)
    add_command("compact", compact, "target", "file-mb", *output_opts)
    add_command("promote", promote, "target", *output_opts)
    add_command("refresh", refresh, "target")
    add_command("train", train, "target", "sample-size", "seed", *output_opts)
    add_command("score", score, "target", "models")
    add_command("reconcile", reconcile_layers, "target", *stage_opts, *output_opts)
    add_command("dashboard", export_dashboard, "target")
    add_command("report", report, "target", "models", *output_opts).add_argument(
        "name", choices=REPORTS
    )
    add_command("sql", run_sql, "target", *output_opts).add_argument("query")
    add_command("superseded", list_superseded, "target")
    stage_parser = add_command(
        "stream-stage", stream_stage, "target", *stage_opts, "every", "files-per-batch"
    )
    stage_parser.add_argument("names", nargs="+", choices=["bronze", "stage-to-gold"])
    bronze_parser = add_command(
        "stream-bronze", stream_bronze, "target", "models", "every", "files-per-batch"
    )
    bronze_parser.add_argument(
        "names", nargs="+", choices=_BRONZE_STREAMS | _MODEL_STREAMS
    )
    return parser
