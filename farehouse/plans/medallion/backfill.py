"""Idempotent backfill of one staged month partition into bronze and silver."""

import re

from farehouse.plans.bronze.load import (
    LoadResult,
    load_files,
    load_history,
    generate_write_label,
)
from farehouse.plans.medallion.run import sync_silver
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.stage import Stage, filter_by_path
from farehouse.tables import BRONZE_TRIPS, LOAD_LOG


class BackfillConflictError(RuntimeError):
    """Raised when a month cannot be replaced independently of other months."""


def backfill_month(
    lake: Lakehouse, stage: Stage, year: int, month: int, path_prefix: str = "yellow/"
) -> LoadResult:
    """Load one month partition's Parquet files, replacing any previous backfill of that month.

    No other month is listed, read or rewritten. Files are selected by partition path, regardless
    of their pickup times. Raises ``BackfillConflictError`` if a non-backfill load has already
    ingested files for this month, because those rows are stored together with other months.
    """
    pattern = rf"{re.escape(path_prefix)}puYear={year}/puMonth={month}/.*\.parquet"
    bronze = lake[BRONZE_TRIPS]
    load_log = lake[LOAD_LOG]
    label_prefix = f"month_{year}_{month}"
    previous_write = next(
        (
            write
            for write in bronze.writes()
            if write.label.startswith(f"{label_prefix}_")
        ),
        None,
    )
    if any(not write.label.startswith("month_") for write in bronze.writes()):
        backfill_loads = load_log.read(
            [
                w
                for w in load_log.writes()
                if previous_write and w.label == previous_write.label
            ]
        )
        month_loads = filter_by_path(load_history(lake), pattern).filter(
            "rows_loaded > 0"
        )
        if not month_loads.join(backfill_loads, "load_id", "left_anti").isEmpty():
            raise BackfillConflictError(
                f"another load has taken files of {year}-{month:02}"
            )
    label = generate_write_label(label_prefix)
    write = (
        bronze.next_revision(previous_write, label)
        if previous_write
        else bronze.next_write("append", label)
    )
    result = load_files(lake, stage, stage.files(pattern), write)
    sync_silver(lake)
    return result
