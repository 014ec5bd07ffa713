"""Compacts the small files left by repeated silver appends into a few files per pickup month."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from farehouse.functions.hashing import row_hash
from farehouse.functions.wall_clock import date_of, month_start
from farehouse.operators.grouping import aggregate
from farehouse.operators.joins import null_safe_join
from farehouse.operators.scratch import materialize
from farehouse.operators.settings import temporary_session_conf
from farehouse.schemas import PICKUP
from farehouse.sources.folders import Folder
from farehouse.sources.lakehouse import Table

TARGET_FILE_BYTES = 256 << 20
# Approximate maximum rows sorted per task. In memory, rows take over 10x their on-disk size.
RUN_ROWS = 500_000

_PICKUP_DATE_EXPR = f"{date_of(PICKUP)} AS pickup_date"
_PICKUP_MONTH_EXPR = f"{month_start(PICKUP)} AS pickup_month"


class CompactionError(RuntimeError):
    """Raised when the compacted rows differ from the originals. The table is left unchanged."""


def compact(silver: Table, file_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Compact the table into files of about ``file_bytes``. Return False if already compacted.

    The new files replace the old ones atomically, and only if both contain the same rows. Rows are
    distributed by source file and row index, so even heavily duplicated trips do not cause skew.

    Each file consists of sorted runs that each cover a range of pickup dates, so pickup time
    filters can skip Parquet pages. Each task sorts at most one run, regardless of file size.

    The old files are scanned twice: once for the per-date statistics that determine the file layout
    and fingerprint, and once for the rewrite.
    """
    writes = silver.required_writes()
    if [write.kind for write in writes] == ["compact"]:
        return False
    rows = silver.read(writes)
    date_stats = _compute_date_stats(rows)
    file_plan = _plan_output_files(date_stats, file_bytes)
    [[row_count, checksum, rows_per_file, file_count]] = file_plan.selectExpr(
        "coalesce(sum(trips), 0)",
        "sum(hashes)",
        "coalesce(max(file_rows), 1)",
        "coalesce(sum(files), 1)",
    ).collect()
    sorted_df = _range_partition_and_sort(
        _with_sort_position(rows, date_stats), row_count
    ).selectExpr("*", _PICKUP_MONTH_EXPR)
    with_file_id = null_safe_join(
        sorted_df, broadcast(file_plan), ["pickup_month"]
    ).selectExpr(
        *rows.columns, "pickup_month", "int(first_file + place % files) AS file"
    )
    partitioned_df = with_file_id.repartitionById(file_count, "file")

    write = silver.next_write("compact", writes[-1].label)
    # Without concurrent writers, Spark sorts each task's rows by partition column before writing.
    with temporary_session_conf(
        silver.spark, "spark.sql.maxConcurrentOutputFileWriters", "2"
    ):
        folder = silver.prepare(
            partitioned_df, write, "pickup_month", rows_per_file + rows_per_file // 4
        )
    compacted_df = silver.scan([folder])
    if compacted_df.selectExpr(*_fingerprint_aggregates(compacted_df)).first() != (
        row_count,
        checksum,
    ):
        raise CompactionError(
            f"the rewritten rows of {silver.spec} differ from the stored ones"
        )
    silver.commit(write)
    silver.remove_own_superseded()
    return True


def read_month(silver: Table, month: date) -> DataFrame:
    """Read the trips picked up in ``month``, applying partition pruning to compacted files."""
    first_day = month.replace(day=1).isoformat()
    folders = [
        (
            f"{write.folder}/pickup_month={first_day}"
            if write.kind == "compact"
            else write.folder
        )
        for write in silver.required_writes()
    ]
    existing_folders = [
        name
        for name in folders
        if Folder(silver.spark, f"{silver.location}/{name}").exists()
    ]
    rows = silver.scan(existing_folders) if existing_folders else silver.read([])
    start = f"timestamp_ntz'{first_day}'"
    return rows.filter(
        f"{PICKUP} >= {start} AND {PICKUP} < {start} + INTERVAL '1' MONTH"
    )


def summarize_files_by_month(silver: Table) -> DataFrame:
    """Return the trip count, total fare, pickup time range and file count per pickup month."""
    return aggregate(
        silver.read(),
        [_PICKUP_MONTH_EXPR],
        "count(*) AS total_trips",
        "sum(fare_amount) AS total_fare",
        f"min({PICKUP}) AS first_pickup",
        f"max({PICKUP}) AS last_pickup",
        "count(DISTINCT _metadata.file_path) AS data_files",
    )


def _compute_date_stats(rows: DataFrame) -> DataFrame:
    """Return each pickup date's fingerprint and the size of files whose first row has that date.

    With only one row per date, the result is coalesced to one partition to avoid further shuffles.
    """
    size_expr = (
        "sum(_metadata.file_size) FILTER (WHERE _metadata.row_index = 0) AS bytes"
    )
    date_stats = aggregate(
        rows, [_PICKUP_DATE_EXPR], *_fingerprint_aggregates(rows), size_expr
    )
    return materialize(date_stats, "date-totals").coalesce(1)


def _plan_output_files(dates: DataFrame, file_bytes: int) -> DataFrame:
    """Return each month's totals, rows per file, output file count and first file index."""
    sums = (f"sum({name}) AS {name}" for name in ("trips", "hashes", "bytes"))
    month_stats = aggregate(
        dates, ["trunc(pickup_date, 'month') AS pickup_month"], *sums
    )
    bytes_per_row = "sum(bytes) OVER () / sum(trips) OVER ()"
    return (
        month_stats.selectExpr(
            "*", f"greatest(floor({file_bytes} / ({bytes_per_row})), 1) AS file_rows"
        )
        .selectExpr("*", "ceil(trips / file_rows) AS files")
        .selectExpr(
            "*", "sum(files) OVER (ORDER BY pickup_month) - files AS first_file"
        )
    )


def _with_sort_position(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``place``, a date-ordered sort position assigned by hash within each date's range."""
    offset_expr = "sum(trips) OVER (ORDER BY pickup_date) - trips AS first_place"
    date_offsets = broadcast(dates.selectExpr("pickup_date", "trips", offset_expr))
    salted_df = rows.selectExpr(
        "*", _PICKUP_DATE_EXPR, "hash(_metadata.file_path, _metadata.row_index) AS lot"
    )
    position_expr = "first_place + pmod(lot, trips) AS place"
    return null_safe_join(salted_df, date_offsets, ["pickup_date"]).selectExpr(
        *rows.columns, position_expr
    )


def _range_partition_and_sort(df: DataFrame, row_count: int) -> DataFrame:
    """Partition into equal ``place`` ranges and sort each partition by pickup time.

    Avoids ``repartitionByRange``, which needs an extra scan to find the range bounds.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_count = max(math.ceil(row_count / RUN_ROWS), parallelism)
    rows_per_partition = max(math.ceil(row_count / partition_count), 1)
    partitioned_df = df.repartitionById(
        partition_count, expr(f"int(place div {rows_per_partition})")
    )
    return partitioned_df.sortWithinPartitions(PICKUP)


def _fingerprint_aggregates(rows: DataFrame) -> tuple[str, str]:
    """Return SQL aggregates for an order-independent fingerprint: row count and row hash sum."""
    return (
        "count(*) AS trips",
        f"sum(cast({row_hash(rows.columns)} AS decimal(28, 0))) AS hashes",
    )
