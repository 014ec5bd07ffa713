"""Multi-layer jobs that run against a directory of exported tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.grouping import union_all
from farehouse.operators.scratch import materialize
from farehouse.plans.bronze.load import load_stage
from farehouse.plans.bronze.newest import split_latest_load
from farehouse.plans.gold.metrics import HOURLY, METRIC_TABLES, read_all_metrics
from farehouse.plans.medallion import run
from farehouse.plans.medallion.reconciliation import reconcile
from farehouse.plans.medallion.retraction import (
    retract_replaced_files,
    build_retraction_report,
)
from farehouse.plans.silver.queries import read_bronze
from farehouse.sources.exports import read_export
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.stage import TableStage
from farehouse.tables import BRONZE_TRIPS, BRONZE_TRIPS_WITH_LOAD_ID


def silver_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold, and return the union of the three gold metric tables."""
    lake = Lakehouse.scratch(spark)
    run.rebuild_silver_and_gold(lake, read_bronze(spark, data_dir))
    return read_all_metrics(lake)


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after bronze, resume it from the stored tables and return the hourly metrics."""
    stage = TableStage(read_export(spark, data_dir, "staged_trips"))
    interrupted_lake = Lakehouse.scratch(spark)
    load_stage(interrupted_lake, stage, probe_pattern=None)
    resumed_lake = Lakehouse(spark, interrupted_lake.root)
    run.update(resumed_lake, stage, train=False)
    return HOURLY.read(resumed_lake)


def medallion_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the files in the load history, then load the rest incrementally.

    Returns the union of the three gold tables, which matches a single run over all files.
    """
    staged = read_export(spark, data_dir, "staged_trips")
    previously_loaded = staged.join(
        read_export(spark, data_dir, "load_history"), "file_path", "left_semi"
    )
    lake = Lakehouse.scratch(spark)
    run.update(lake, TableStage(previously_loaded), train=False)
    run.update(lake, TableStage(staged), train=False)
    return read_all_metrics(lake)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from stage to gold, then reconcile row counts and amounts across layers."""
    staged = read_export(spark, data_dir, "staged_trips")
    lake = Lakehouse.scratch(spark)
    load_stage(lake, TableStage(staged), probe_pattern=None)
    run.sync_downstream_tables(lake, train=False)
    return reconcile(lake, [staged])


def bronze_retract_replaced_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from every load, then retract the superseded loads of reloaded files."""
    lake = Lakehouse.scratch(spark)
    trips = read_export(spark, data_dir, "loaded_trips")
    lake[BRONZE_TRIPS_WITH_LOAD_ID].replace(
        trips.selectExpr("*", "NULL AS file_path", "NULL AS file_row")
    )
    run.sync_downstream_tables(lake, train=False)
    retract_replaced_files(lake, read_export(spark, data_dir, "file_loads"))
    return build_retraction_report(lake)


def medallion_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query row and trip counts through the SQL catalog before and after the latest load.

    Database names get a unique prefix to avoid collisions with other lakehouses.
    """
    prefix = f"lake_{uuid.uuid4().hex[:12]}_"
    lake = Lakehouse.scratch(spark, prefix)
    load = split_latest_load(read_bronze(spark, data_dir))
    gold_specs = [table.spec for table in METRIC_TABLES]
    count_clauses = {
        name: f"count(*) trips FROM {prefix}{name}.trips"
        for name in ("bronze", "silver")
    }
    count_clauses |= {
        spec.name: f"nvl(sum(total_trips), 0) trips FROM {prefix}{spec}"
        for spec in gold_specs
    }
    snapshots = []
    for phase, df in (("built", load.older_rows), ("updated", load.rows)):
        lake[BRONZE_TRIPS].append(df, phase)
        run.sync_downstream_tables(lake, train=False)
        for spec in gold_specs:
            lake[spec].remove_own_superseded()
        counts_sql = " UNION ALL ".join(
            f"SELECT '{phase}' AS phase, '{name}' AS table_name, count(*) AS row_count, {clause}"
            for name, clause in count_clauses.items()
        )
        snapshots.append(materialize(spark.sql(counts_sql), "table-counts"))
    return union_all(snapshots)
