"""Bronze jobs and audits that run against a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.bronze import audits
from farehouse.plans.bronze.convert import (
    extract_invalid_values,
    convert_records,
    convert_rows,
    get_rejected_rows,
)
from farehouse.plans.bronze.load import (
    JANUARY_PATTERN,
    YEAR_PATTERN,
    load_new_files,
    load_records,
)
from farehouse.sources.exports import read_export
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.stage import TableStage, filter_by_path
from farehouse.tables import LOAD_REJECTS, BRONZE_TRIPS_WITH_LINEAGE


def stage_file_listing(
    spark: SparkSession, data_dir: str, pattern: str = JANUARY_PATTERN
) -> DataFrame:
    """List the staged files that match a pattern, as a check before loading.

    ``FolderStage.files`` returns the same listing for a real directory tree.
    """
    return filter_by_path(read_export(spark, data_dir, "stage_files"), pattern)


def stage_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in the wrong month's partition; loads select by path and still include them."""
    return audits.audit_partitions(
        read_export(spark, data_dir, "staged_trips"), "tpeppickupdatetime"
    )


def stage_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files selected for loading that contain the same trips as another file."""
    return audits.find_duplicate_files(
        convert_rows([_read_selected_rows(spark, data_dir)])
    )


def record_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in each file's JSON records to detect schema drift."""
    return audits.profile_json_fields(read_export(spark, data_dir, "staged_records"))


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending files based on the load history and return the appended row count per file."""
    stage = TableStage(
        read_export(spark, data_dir, "staged_trips"),
        read_export(spark, data_dir, "stage_files"),
    )
    history_df = read_export(spark, data_dir, "load_history")
    result = load_new_files(Lakehouse.scratch(spark), stage, earlier_history=history_df)
    appended_df = result.files.filter("rows_loaded > 0")
    return appended_df.selectExpr("file_path", "reason", "rows_loaded AS rows_appended")


def bronze_load_dynamic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON records with no fixed schema and return the stored trips with their lineage."""
    lake = Lakehouse.scratch(spark)
    load_records(lake, read_export(spark, data_dir, "staged_records"))
    return lake[BRONZE_TRIPS_WITH_LINEAGE].read().drop("load_timestamp")


def bronze_record_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the errors in rejected JSON records by file, field and reason."""
    records_df = filter_by_path(
        read_export(spark, data_dir, "staged_records"), YEAR_PATTERN
    )
    return audits.summarize_errors(convert_records(records_df).filter("is_rejected"))


def bronze_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected staged rows and return their invalid values."""
    quarantine_table = Lakehouse.scratch(spark)[LOAD_REJECTS]
    quarantine_table.replace(get_rejected_rows([_read_selected_rows(spark, data_dir)]))
    return extract_invalid_values(quarantine_table.read())


def bronze_load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcome for each file."""
    return audits.build_file_report(
        convert_rows([_read_selected_rows(spark, data_dir)])
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, signs, range and distinct values of every numeric bronze column."""
    return audits.profile_columns(read_export(spark, data_dir, "bronze_trips"))


def bronze_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips in bronze, which inflate the gold metrics."""
    return audits.find_duplicate_trips(read_export(spark, data_dir, "bronze_trips"))


def bronze_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between pickup and ingestion into bronze."""
    return audits.compute_arrival_delays(read_export(spark, data_dir, "bronze_trips"))


def _read_selected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_path(read_export(spark, data_dir, "staged_trips"), YEAR_PATTERN)
