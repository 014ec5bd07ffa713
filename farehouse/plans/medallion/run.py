"""Runs the layers in order: stage, bronze, silver, gold and the fare model.

Each write is labelled with the upstream write it was derived from. The tables therefore act as
their own checkpoints, and the same call handles an initial run, an incremental update or a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from farehouse.operators.grouping import union_all
from farehouse.plans.bronze.load import YEAR_PATTERN, load_new_files, load_stage
from farehouse.plans.fares.training import train_fare_model
from farehouse.plans.gold.by_date import backfill_date_metrics, rebuild_date_metrics
from farehouse.plans.gold.metrics import (
    merge_into_gold,
    publish_gold,
    rebuild_gold,
    compute_shared_totals,
)
from farehouse.plans.silver.clean import append_to_silver, clean_trips, rebuild_silver
from farehouse.sources.catalog import publish_views
from farehouse.sources.lakehouse import Lakehouse, Stamp, TableSpec
from farehouse.sources.stage import Stage
from farehouse.tables import (
    BRONZE_TRIPS,
    DAILY_METRICS,
    DATE_METRICS,
    HOURLY_METRICS,
    MODEL_METRICS,
    PAYMENT_METRICS,
    SILVER_TRIPS,
    TAXI_PREDICTIONS,
    TRIP_TOTALS,
)

# A pipeline step that writes a table, given the lakehouse, upstream rows and a write label.
Step = Callable[[Lakehouse, DataFrame, str], object]

_REPORTED_TABLES = {"bronze": BRONZE_TRIPS, "silver": SILVER_TRIPS} | {
    spec.name: spec
    for spec in (
        HOURLY_METRICS,
        DAILY_METRICS,
        PAYMENT_METRICS,
        TAXI_PREDICTIONS,
        MODEL_METRICS,
    )
}


def run_pipeline(
    lake: Lakehouse,
    stage: Stage,
    pattern: str = YEAR_PATTERN,
    *,
    quarantine: bool = False,
) -> DataFrame:
    """Run a full refresh from the staged files and return each table's row count."""
    load_stage(lake, stage, pattern, quarantine=quarantine)
    sync_downstream_tables(lake)
    return count_table_rows(lake)


def update(
    lake: Lakehouse,
    stage: Stage,
    pattern: str = YEAR_PATTERN,
    *,
    quarantine: bool = False,
    train: bool = True,
) -> None:
    """Load pending files and sync downstream tables. Also resumes an interrupted run."""
    load_new_files(lake, stage, pattern, quarantine=quarantine)
    sync_downstream_tables(lake, train)


def sync_downstream_tables(lake: Lakehouse, train: bool = True) -> None:
    """Sync silver, gold and the model with bronze, skipping completed work."""
    if lake.catalog_prefix is not None:
        # A previous run may have stopped between writing a table and updating its catalog view.
        publish_views(lake, _REPORTED_TABLES.values(), lake.catalog_prefix)
    sync_silver(lake)
    _sync_table(
        lake,
        SILVER_TRIPS,
        TRIP_TOTALS,
        rebuild_gold,
        merge_into_gold,
        compute_shared_totals,
    )
    publish_gold(lake)
    silver_stamp = lake[SILVER_TRIPS].stamp()
    if train and lake[MODEL_METRICS].last_label() != silver_stamp:
        train_fare_model(lake, label=silver_stamp)


def sync_silver(lake: Lakehouse) -> None:
    """Sync silver with bronze."""
    _sync_table(
        lake, BRONZE_TRIPS, SILVER_TRIPS, rebuild_silver, append_to_silver, clean_trips
    )


def sync_date_metrics(lake: Lakehouse) -> DataFrame:
    """Sync the per-date metrics with silver and return the stored table."""
    _sync_table(
        lake, SILVER_TRIPS, DATE_METRICS, rebuild_date_metrics, backfill_date_metrics
    )
    return lake[DATE_METRICS].read()


def rebuild_silver_and_gold(lake: Lakehouse, bronze: DataFrame | None = None) -> None:
    """Rebuild silver and the three gold tables from ``bronze`` (default: the stored table)."""
    if bronze is None:
        bronze_table = lake[BRONZE_TRIPS]
        silver = rebuild_silver(lake, bronze_table.read(), bronze_table.stamp())
    else:
        silver = rebuild_silver(lake, bronze)
    rebuild_gold(lake, silver, lake[SILVER_TRIPS].stamp())


def count_table_rows(lake: Lakehouse) -> DataFrame:
    """Return the row count of each table reported by a full run."""
    return union_all(
        lake[spec].read().selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, spec in _REPORTED_TABLES.items()
    )


def _sync_table(
    lake: Lakehouse,
    source_spec: TableSpec,
    target_spec: TableSpec,
    rebuild_step: Step,
    incremental_step: Step,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Apply unprocessed source appends to the target, or rebuild it if the source was replaced.

    If source writes were revised, ``transform`` recomputes only the target writes derived from
    them. Without ``transform``, a revision triggers a full rebuild.
    """
    source = lake[source_spec]
    target = lake[target_spec]
    source_writes, target_writes = source.required_writes(), target.writes()
    source_stamp = Stamp.of(source_writes)
    target_stamps = [Stamp.parse(write.label) for write in target_writes]
    has_valid_lineage = (
        target_stamps
        and all(target_stamps)
        and target_stamps[-1].number in {write.number for write in source_writes}
    )
    if (
        not has_valid_lineage
        or transform is None
        and target_stamps[-1].revision != source_stamp.revision
    ):
        rebuild_step(lake, source.read(source_writes), str(source_stamp))
        return
    for write, stamp in zip(target_writes, target_stamps):
        input_writes = [w for w in source_writes if w.number <= stamp.number]
        source_writes = source_writes[len(input_writes) :]
        if any(w.revision > stamp.revision for w in input_writes):
            target.revise(
                write,
                transform(source.read(input_writes)),
                str(Stamp(stamp.number, source_stamp.revision)),
            )
    if source_writes:
        incremental_step(lake, source.read(source_writes), str(source_stamp))
