"""Data quality audits for staged source data and the bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farehouse.functions.hashing import row_hash
from farehouse.functions.wall_clock import date_of
from farehouse.operators.grouping import aggregate
from farehouse.operators.joins import null_safe_join
from farehouse.operators.profiling import numeric_profile
from farehouse.operators.scratch import create_small_df
from farehouse.plans.bronze.convert import extract_invalid_values, parse_records
from farehouse.schemas import PICKUP, TRIP_COLUMNS, TRIP_FIELDS


def build_file_report(converted_df: DataFrame) -> DataFrame:
    """Report each file's load status, parsed/loaded/rejected counts and first error location."""
    counts_df = aggregate(
        converted_df.selectExpr(
            "file_path",
            "file_row",
            "if(is_rejected, errors[0].column_name, NULL) AS bad_column",
        ),
        ["file_path", "bad_column"],
        "count(*) AS n",
        "min(file_row) AS first_row",
    )
    rejected_filter = "FILTER (WHERE bad_column IS NOT NULL)"
    return aggregate(
        counts_df,
        ["file_path"],
        """CASE count(bad_column)
            WHEN 0 THEN 'LOADED' WHEN count(*) THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED'
        END AS status""",
        "sum(n) AS rows_parsed",
        "sum(if(bad_column IS NULL, n, 0)) AS rows_loaded",
        "sum(if(bad_column IS NULL, 0, n)) AS rows_rejected",
        f"min(first_row) {rejected_filter} AS first_error_row",
        f"min_by(bad_column, first_row) {rejected_filter} AS first_error_column",
    )


def summarize_errors(rejected_df: DataFrame) -> DataFrame:
    """Count the invalid values in rejected rows by file, column and reason."""
    return aggregate(
        extract_invalid_values(rejected_df),
        ["file_path", "column_name", "reason"],
        "count(*) AS bad_values",
        "min(file_row) AS first_row",
    )


def with_partition_columns(staged_df: DataFrame) -> DataFrame:
    """Add ``puyear`` and ``pumonth`` parsed from the file path, or null if absent from it."""
    partition_exprs = (
        f"try_cast(regexp_extract(file_path, '{key}=([0-9]+)/') AS int) AS {key.lower()}"
        for key in ("puYear", "puMonth")
    )
    return staged_df.selectExpr("*", *partition_exprs)


def audit_partitions(staged_df: DataFrame, pickup_col: str = PICKUP) -> DataFrame:
    """Count each year/month partition's trips picked up before, during and after that month."""
    pickup_month = (
        f"named_struct('year', year({pickup_col}), 'month', month({pickup_col}))"
    )
    partition_month = "named_struct('year', puyear, 'month', pumonth)"
    placement_expr = f"""CASE
        WHEN {pickup_col} IS NULL OR puyear IS NULL OR pumonth IS NULL THEN 'unknown'
        WHEN {pickup_month} = {partition_month} THEN 'in_month'
        WHEN {pickup_month} < {partition_month} THEN 'earlier'
        ELSE 'later'
    END"""
    return aggregate(
        staged_df.selectExpr("*", f"{placement_expr} AS placement"),
        ["puyear", "pumonth"],
        "count(DISTINCT file_path) AS files",
        "count(*) AS total_rows",
        *(
            f"count_if(placement = '{placement}') AS {placement}_rows"
            for placement in ("in_month", "earlier", "later", "unknown")
        ),
        f"min({pickup_col}) AS first_pickup",
        f"max({pickup_col}) AS last_pickup",
    )


def find_duplicate_files(converted_df: DataFrame) -> DataFrame:
    """Find files with the same trips as another file, in any order, which would be loaded twice.

    ``same_as`` is the first path in each group of duplicates. Files are compared by row count and
    two sums of 64-bit row hashes, so only one row per file and task is shuffled.
    """
    checksum_cols = ["row_count", "first_sum", "second_sum"]
    hash_exprs = (
        f"cast({row_hash(TRIP_COLUMNS, seed)} AS decimal(28, 0))" for seed in (1, 2)
    )
    sum_exprs = (
        f"sum({expr}) AS {name}" for expr, name in zip(hash_exprs, checksum_cols[1:])
    )
    checksums_df = aggregate(
        converted_df.filter("NOT is_rejected"),
        ["file_path"],
        "count(*) AS row_count",
        *sum_exprs,
    )
    canonical_df = aggregate(checksums_df, checksum_cols, "min(file_path) AS same_as")
    duplicates_df = null_safe_join(checksums_df, canonical_df, checksum_cols).filter(
        "NOT file_path <=> same_as"
    )
    return duplicates_df.select("file_path", "same_as", "row_count")


def profile_json_fields(records_df: DataFrame) -> DataFrame:
    """Count JSON records by file, top-level field and JSON type.

    Records that are not JSON objects are counted as 'unreadable' with a null field name.
    """
    explode_expr = (
        "explode_outer(cast(fields AS map<string, variant>)) AS (field_name, value)"
    )
    fields_df = (
        parse_records(records_df)
        .selectExpr("file_path", "fields IS NULL AS is_unreadable", explode_expr)
        .filter("is_unreadable OR field_name IS NOT NULL")
    )
    # Strip nested types and precision to keep the number of distinct types per field low.
    base_type_expr = "substring_index(substring_index(schema_of_variant(value), '<', 1), '(', 1) AS kind"
    json_type_expr = """CASE
        WHEN field_name IS NULL THEN 'unreadable'
        WHEN kind IS NULL OR kind = 'VOID' THEN 'null'
        WHEN kind IN ('BOOLEAN', 'STRING', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type"""
    counts_df = aggregate(
        fields_df, ["file_path", "field_name", base_type_expr], "count(*) AS n"
    )
    profile_df = aggregate(
        counts_df, ["file_path", "field_name", json_type_expr], "sum(n) AS record_count"
    )
    source_names = ", ".join(f"'{field.source}'" for field in TRIP_FIELDS)
    return profile_df.selectExpr(
        "*", f"coalesce(field_name IN ({source_names}), false) AS is_source_field"
    )


def profile_columns(bronze_df: DataFrame) -> DataFrame:
    """Profile every numeric trip column to help validate the cleaning bounds."""
    numeric_cols = [
        name
        for name, sql_type in TRIP_COLUMNS.items()
        if sql_type in ("bigint", "double")
    ]
    return numeric_profile(bronze_df, numeric_cols)


def find_duplicate_trips(
    bronze_df: DataFrame, max_bitmap_loads: int = 512
) -> DataFrame:
    """Find duplicate trips in bronze, with the number of copies and distinct loads for each.

    A distinct count of loads shuffles all trips twice. With at most ``max_bitmap_loads`` loads, a
    bitmap with one bit per load is used instead, which needs only one shuffle.
    """
    load_count_expr = "count(DISTINCT load_timestamp)"
    loads = bronze_df.select("load_timestamp").distinct().take(max_bitmap_loads + 1)
    if len(loads) <= max_bitmap_loads:
        bit_positions_df = create_small_df(
            bronze_df.sparkSession,
            (
                (timestamp, *divmod(index, 64))
                for index, (timestamp,) in enumerate(loads)
            ),
            {"load_timestamp": "timestamp_ntz", "word": "int", "bit": "int"},
        )
        bronze_df = bronze_df.join(broadcast(bit_positions_df), "load_timestamp")
        load_count_expr = " + ".join(
            f"bit_count(bit_or(if(word = {word_index}, shiftleft(1L, bit), 0)))"
            for word_index in range(len(loads) // 64 + 1)
        )
    return aggregate(
        bronze_df,
        TRIP_COLUMNS,
        "count(*) AS copies",
        f"bigint({load_count_expr}) AS loads",
        "min(load_timestamp) AS first_load",
        "max(load_timestamp) AS last_load",
    ).filter("copies > 1")


def compute_arrival_delays(bronze_df: DataFrame) -> DataFrame:
    """Count trips by calendar days from pickup to load, with the cumulative share of trips.

    This shows how long to wait for late-arriving data before trusting a period's metrics. Clock
    errors appear as negative or very long delays. The unpartitioned window processes only one row
    per distinct delay, so its size is bounded by the date range.
    """
    delay_expr = f"bigint(datediff({date_of('load_timestamp')}, {date_of(PICKUP)})) AS delay_days"
    delays_df = aggregate(
        bronze_df.filter(f"{PICKUP} IS NOT NULL"), [delay_expr], "count(*) AS trips"
    )
    share_expr = (
        "sum(trips) OVER (ORDER BY delay_days) / sum(trips) OVER () AS share_arrived"
    )
    return delays_df.selectExpr("*", share_expr)
