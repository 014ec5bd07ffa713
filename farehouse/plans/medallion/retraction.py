"""Removes rows loaded from superseded file versions from bronze, silver and gold.

Totals are never decremented, because subtraction cannot undo a NaN and could be applied twice
after a restart. Instead, the affected writes are rewritten without the retracted rows, and only
the downstream writes derived from them are recomputed.
"""

from pyspark.sql import DataFrame

from farehouse.operators.grouping import aggregate, union_all
from farehouse.operators.joins import broadcast_if_small, null_safe_join
from farehouse.operators.scratch import materialize
from farehouse.plans.bronze.load import load_history, generate_write_label
from farehouse.plans.gold.metrics import METRIC_TABLES, read_all_metrics
from farehouse.plans.gold.totals import select_metrics, aggregate_trip_totals
from farehouse.plans.medallion.run import sync_downstream_tables
from farehouse.plans.silver.clean import clean_trips
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import (
    BRONZE_TRIPS_WITH_LOAD_ID,
    RETRACTED_LOADS,
    RETRACTED_TOTALS,
    SILVER_TRIPS,
)

_GROUP_KEYS = ["table_name", "group_key"]
_METRIC_COLUMNS = ["total_trips", "avg_fare", "total_revenue"]


def find_superseded_loads(attempts: DataFrame) -> DataFrame:
    """Return attempts that precede their file's latest successful load, by time and ``load_id``."""
    sort_key = "struct(attempted_at, load_id)"
    latest_loads = aggregate(
        attempts.filter("outcome = 'LOADED'"),
        ["file_path"],
        f"max({sort_key}) AS newest",
    )
    superseded = attempts.join(latest_loads, "file_path").filter(f"{sort_key} < newest")
    return superseded.select("load_id", "file_path")


def retract_replaced_files(lake: Lakehouse, attempts: DataFrame | None = None) -> None:
    """Record superseded loads and delete their rows. This operation is idempotent.

    ``attempts`` has ``load_id``, ``file_path``, ``attempted_at`` and ``outcome`` columns, and
    defaults to the lakehouse's load history. Identical trips from other loads are retained, as are
    loads not listed in ``attempts``.
    """
    if attempts is None:
        attempts = load_history(lake).filter("load_id IS NOT NULL")
    _record_superseded_loads(lake, find_superseded_loads(attempts))
    bronze = lake[BRONZE_TRIPS_WITH_LOAD_ID]
    retracted_ids = broadcast_if_small(
        lake[RETRACTED_LOADS].read_or_empty().select("load_id")
    )
    load_folders_df = bronze.read().selectExpr(
        "load_id", "split_part(_metadata.file_path, '/', -2) folder"
    )
    affected_df = (
        load_folders_df.join(retracted_ids, "load_id", "left_semi")
        .select("folder")
        .distinct()
    )
    affected_folders = {folder for (folder,) in affected_df.collect()}
    for write in bronze.writes():
        if write.folder in affected_folders:
            remaining = bronze.read([write]).join(retracted_ids, "load_id", "left_anti")
            bronze.revise(write, remaining, write.label)
    sync_downstream_tables(lake, train=False)


def build_retraction_report(lake: Lakehouse) -> DataFrame:
    """Return removed trip counts and current metrics for each non-empty table and group."""

    def with_group_keys(table_name: str, df: DataFrame, key: str = "NULL") -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS table_name", f"bigint({key}) AS group_key", "*"
        )

    null_metrics = "double(NULL) AS avg_fare", "double(NULL) AS total_revenue"
    bronze = (
        lake[BRONZE_TRIPS_WITH_LOAD_ID]
        .read()
        .selectExpr("count(*) AS total_trips", *null_metrics)
    )
    silver = select_metrics(
        aggregate_trip_totals(lake[SILVER_TRIPS].read(), []),
        _METRIC_COLUMNS,
        rounded=True,
    )
    gold = read_all_metrics(lake).selectExpr(
        "metric_table AS table_name", "group_key", *_METRIC_COLUMNS
    )
    remaining = union_all(
        [with_group_keys("bronze", bronze), with_group_keys("silver", silver), gold]
    )

    totals = lake[RETRACTED_TOTALS].read_or_empty()
    loads = lake[RETRACTED_LOADS].read_or_empty()
    removals = [
        with_group_keys("bronze", loads.withColumnRenamed("row_count", "total_trips")),
        with_group_keys("silver", totals),
        *(with_group_keys(table.title, totals, table.key) for table in METRIC_TABLES),
    ]
    removed = union_all(df.select(*_GROUP_KEYS, "total_trips") for df in removals)
    removed_counts = aggregate(removed, _GROUP_KEYS, "sum(total_trips) AS removed")
    return null_safe_join(
        remaining.filter("total_trips > 0"), removed_counts, _GROUP_KEYS, "left"
    ).selectExpr(
        *_GROUP_KEYS, "coalesce(removed, 0) AS trips_removed", *_METRIC_COLUMNS
    )


def _record_superseded_loads(lake: Lakehouse, superseded: DataFrame) -> None:
    """Record each newly superseded load's row count and totals before its rows are deleted."""
    loads_table = lake[RETRACTED_LOADS]
    totals_table = lake[RETRACTED_TOTALS]
    newly_superseded = materialize(
        superseded.join(loads_table.read_or_empty(), "load_id", "left_anti"),
        "superseded",
    )
    if newly_superseded.isEmpty():
        return
    load_ids = broadcast_if_small(newly_superseded.select("load_id"))
    trips = (
        lake[BRONZE_TRIPS_WITH_LOAD_ID].read().join(load_ids, "load_id", "left_semi")
    )
    load_totals = aggregate_trip_totals(
        clean_trips(trips), ["load_id", *(table.key for table in METRIC_TABLES)]
    )
    label = generate_write_label("retraction")
    totals_table.append(
        load_totals.join(totals_table.read_or_empty(), "load_id", "left_anti"), label
    )
    row_counts = aggregate(trips, ["load_id"], "count(*) AS row_count")
    loads_table.append(
        newly_superseded.join(row_counts, "load_id", "left").fillna({"row_count": 0}),
        label,
    )
