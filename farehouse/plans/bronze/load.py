"""Load staged files into bronze exactly once, skipping invalid rows and corrupt files.

A load writes its rows uncommitted, logs each file's outcome under the same write label, and then
commits the rows. Log entries are valid only while bronze contains a write with their label, so the
atomic commit to bronze also commits the load history. An interrupted load neither loses nor
duplicates a file, and replacing bronze resets the history.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from farehouse.operators.grouping import aggregate
from farehouse.operators.scratch import materialize, create_small_df
from farehouse.plans.bronze.convert import (
    get_accepted_rows,
    convert_records,
    convert_rows,
    get_rejected_rows,
)
from farehouse.schemas import LINEAGE_COLUMNS
from farehouse.sources.lakehouse import Lakehouse, TableSpec, Write
from farehouse.sources.stage import Stage, filter_by_path
from farehouse.tables import (
    BRONZE_TRIPS,
    BRONZE_TRIPS_WITH_LOAD_ID,
    LOAD_LOG,
    LOAD_REJECTS,
    RETRACTED_LOADS,
    BRONZE_TRIPS_WITH_LINEAGE,
)

log = logging.getLogger(__name__)

# Default path patterns: the files to load, and those listed first to check the stage is reachable.
YEAR_PATTERN = r".*puYear=2019/.*\.parquet"
JANUARY_PATTERN = r".*puYear=2019/puMonth=1/.*\.parquet"

# A file's content is assumed to be unchanged as long as this metadata is unchanged.
_FILE_METADATA_COLUMNS = ["file_path", "size_bytes", "last_modified"]


@dataclass(frozen=True)
class LoadResult:
    """The result of one load: its load log entries and the rows committed to bronze."""

    files: DataFrame
    rows: DataFrame
    row_count: int


def load_stage(
    lake: Lakehouse,
    stage: Stage,
    pattern: str = YEAR_PATTERN,
    *,
    probe_pattern: str | None = JANUARY_PATTERN,
    lineage: bool = False,
    quarantine: bool = False,
) -> LoadResult:
    """Create or replace bronze from the staged files whose full path matches ``pattern``.

    Files are selected by path only, regardless of their pickup times. ``lineage`` records each
    row's position in its source file, and ``quarantine`` writes rejected rows to a separate table.
    """
    lake.create_layers()
    if probe_pattern:
        log.info(
            "%d staged files match %s",
            stage.files(probe_pattern).count(),
            probe_pattern,
        )
    write = lake[BRONZE_TRIPS].next_write("replace", generate_write_label())
    return load_files(lake, stage, stage.files(pattern), write, lineage, quarantine)


def load_files(
    lake: Lakehouse,
    stage: Stage,
    files_df: DataFrame,
    write: Write,
    lineage: bool = True,
    quarantine: bool = False,
) -> LoadResult:
    """Load the listed files into bronze in a single write, ignoring the load history."""
    inspected_df = materialize(
        stage.inspect(files_df).withColumn("reason", lit("new")), "files"
    )
    return _load_inspected_files(
        lake, stage, inspected_df, write, lineage=lineage, quarantine=quarantine
    )


def load_new_files(
    lake: Lakehouse,
    stage: Stage,
    pattern: str = YEAR_PATTERN,
    *,
    earlier_history: DataFrame | None = None,
    quarantine: bool = False,
) -> LoadResult:
    """Incrementally load matching files that are new, replaced or not yet loaded, with lineage.

    ``earlier_history`` lists load attempts made before this lakehouse took over the stage and is
    merged into its load history. Rows from a replaced file's old version remain until retracted.
    """
    return load_pending_files(
        lake, stage, stage.files(pattern), earlier_history, quarantine
    )


def load_pending_files(
    lake: Lakehouse,
    stage: Stage,
    files_df: DataFrame,
    earlier_history: DataFrame | None = None,
    quarantine: bool = False,
) -> LoadResult:
    """Append the listed files whose content has not been loaded from the same path before.

    File size and modification time only determine whether the content hash is recomputed.
    """
    load_log = lake[LOAD_LOG]
    history_df = load_history(lake)
    imported_df = load_log.read([])
    if earlier_history is not None:
        aligned_history_df = imported_df.unionByName(
            earlier_history, allowMissingColumns=True
        )
        imported_df = aligned_history_df.select(*LOAD_LOG.columns).subtract(history_df)
        history_df = history_df.union(imported_df)
    hashed_df = _with_known_hashes(files_df, load_log.read_or_empty())
    candidates_df = materialize(
        stage.inspect(find_pending_files(hashed_df, history_df).drop("reason")), "files"
    )
    pending_df = materialize(find_pending_files(candidates_df, history_df), "due-files")
    unchanged_df = candidates_df.join(pending_df, "file_path", "left_anti")
    if not unchanged_df.isEmpty():
        # No bronze write has this label, so these entries only cache hashes to avoid rehashing.
        entries_df = unchanged_df.selectExpr(
            *_FILE_METADATA_COLUMNS, "content_hash", "'UNCHANGED' AS outcome"
        )
        load_log.append(
            load_log.read([]).unionByName(entries_df, True),
            generate_write_label("hashes"),
        )
    if lake[BRONZE_TRIPS].writes() and pending_df.isEmpty() and imported_df.isEmpty():
        log.info("no staged file is due")
        return LoadResult(
            load_log.read([]), lake[BRONZE_TRIPS_WITH_LINEAGE].read([]), 0
        )
    write = lake[BRONZE_TRIPS].next_write("append", generate_write_label())
    return _load_inspected_files(
        lake,
        stage,
        pending_df,
        write,
        lineage=True,
        quarantine=quarantine,
        imported=imported_df,
    )


def load_records(
    lake: Lakehouse,
    records_df: DataFrame,
    pattern: str = YEAR_PATTERN,
    *,
    quarantine: bool = False,
) -> int:
    """Create or replace bronze from JSON records, with lineage, and return the loaded row count."""
    label = generate_write_label()
    converted_df = convert_records(filter_by_path(records_df, pattern))
    if quarantine:
        lake[LOAD_REJECTS].append(converted_df.filter("is_rejected"), label)
    bronze = lake[BRONZE_TRIPS_WITH_LINEAGE]
    row_count = bronze.read(
        [bronze.replace(get_accepted_rows(converted_df), label)]
    ).count()
    log.info("loaded %d records into %s", row_count, bronze.spec)
    return row_count


def load_history(lake: Lakehouse) -> DataFrame:
    """Read the log entries for the loads currently in bronze, one per file load attempt."""
    entries_df = _read_for_active_loads(lake, LOAD_LOG)
    retracted_df = lake[RETRACTED_LOADS].read_or_empty()
    return entries_df.join(retracted_df, "load_id", "left_anti").select(
        *LOAD_LOG.columns
    )


def read_quarantined_rows(lake: Lakehouse) -> DataFrame:
    """Read the rows quarantined by the loads currently in bronze."""
    return _read_for_active_loads(lake, LOAD_REJECTS)


def find_pending_files(files_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Find files whose current content has not been loaded, and add a ``reason`` column.

    The reason is 'new' if the path was never attempted, 'retry' if this content was attempted
    before, and 'replaced' otherwise.
    """
    attempts_df = history_df.selectExpr(
        "file_path", "content_hash AS tried_hash", "outcome"
    )
    counts_df = aggregate(
        files_df.join(attempts_df, "file_path", "left"),
        files_df.columns,
        "count(tried_hash) AS tries",
        "count_if(tried_hash = content_hash) AS same_tries",
        "count_if(tried_hash = content_hash AND outcome = 'LOADED') AS loads",
    )
    reason_expr = "CASE WHEN tries = 0 THEN 'new' WHEN same_tries > 0 THEN 'retry' ELSE 'replaced' END"
    return counts_df.filter("loads = 0").selectExpr(
        *files_df.columns, f"{reason_expr} AS reason"
    )


def read_staged_by_schema(stage: Stage, inspected_df: DataFrame) -> list[DataFrame]:
    """Read the inspected files by schema, or return one empty DataFrame if none is readable."""
    return stage.read(inspected_df) or [
        create_small_df(inspected_df.sparkSession, [], LINEAGE_COLUMNS)
    ]


def generate_write_label(prefix: str = "load") -> str:
    """Generate a unique write label."""
    return f"{prefix}_{uuid.uuid4().hex}"


def _with_known_hashes(files_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    hashes_df = aggregate(
        load_log_df, _FILE_METADATA_COLUMNS, "max(content_hash) AS known_hash"
    )
    hash_expr = expr("coalesce(content_hash, known_hash)")
    joined_df = files_df.join(hashes_df, _FILE_METADATA_COLUMNS, "left").withColumn(
        "content_hash", hash_expr
    )
    return joined_df.select(*files_df.columns)


def _load_inspected_files(
    lake: Lakehouse,
    stage: Stage,
    inspected_df: DataFrame,
    write: Write,
    *,
    lineage: bool,
    quarantine: bool,
    imported: DataFrame | None = None,
) -> LoadResult:
    staged_dfs = read_staged_by_schema(stage, inspected_df)
    if quarantine:
        retried_df = inspected_df.filter("reason = 'retry'")
        quarantined_df = read_quarantined_rows(lake).join(
            retried_df, "file_path", "left_semi"
        )
        rejected_df = get_rejected_rows(staged_dfs).join(
            quarantined_df, list(LINEAGE_COLUMNS), "left_anti"
        )
        lake[LOAD_REJECTS].append(rejected_df, write.label)

    bronze = lake[BRONZE_TRIPS_WITH_LOAD_ID]
    load_id_expr = f"xxhash64('{write.label}', file_path) AS load_id"
    accepted_df = get_accepted_rows(convert_rows(staged_dfs)).selectExpr(
        "*", load_id_expr
    )
    if not lineage:
        accepted_df = accepted_df.withColumn("file_row", lit(None))
    written_df = bronze.scan([bronze.prepare(accepted_df, write)])
    counts_df = aggregate(written_df, ["file_path"], "count(*) AS accepted")
    error_expr = "coalesce(problem, if(accepted IS NULL AND row_count > 0, 'all rows rejected', NULL))"
    entries_df = inspected_df.join(counts_df, "file_path", "left").selectExpr(
        "* EXCEPT (problem)",
        f"{error_expr} AS problem",
        f"if({error_expr} IS NULL, 'LOADED', 'FAILED') AS outcome",
        "coalesce(accepted, 0) AS rows_loaded",
        "coalesce(row_count - coalesce(accepted, 0), 0) AS rows_rejected",
        "localtimestamp() AS attempted_at",
        load_id_expr,
    )
    if imported is not None:
        entries_df = entries_df.select(*LOAD_LOG.columns).union(imported)
    load_log = lake[LOAD_LOG]
    logged_df = load_log.read([load_log.append(entries_df, write.label)]).filter(
        "reason IS NOT NULL"
    )
    loaded_df = lake[BRONZE_TRIPS_WITH_LINEAGE if lineage else BRONZE_TRIPS].read(
        [bronze.commit(write)]
    )
    row_count = loaded_df.count()
    log.info("loaded %d rows into %s", row_count, bronze.spec)
    return LoadResult(logged_df, loaded_df, row_count)


def _read_for_active_loads(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    active_labels = {write.label for write in lake[BRONZE_TRIPS].writes()}
    table = lake[spec]
    return table.read(
        [write for write in table.writes() if write.label in active_labels]
    )
