"""Tables exported from another system, each stored as ``<name>.parquet`` in one data folder.

The ``queries`` modules use this folder as the input to their jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.literals import ddl
from farehouse.schemas import LINEAGE_COLUMNS, SOURCE_SCHEMA
from farehouse.tables import BRONZE_TRIPS, FARE_MODELS

# A previous file load attempt; the outcome is LOADED or FAILED.
_ATTEMPT_COLUMNS = {
    "file_path": "string",
    "content_hash": "string",
    "attempted_at": "timestamp_ntz",
    "outcome": "string",
}

EXPORT_SCHEMAS = {
    # Rows from the staged Parquet files, with each file's year and month partition values.
    "staged_trips": LINEAGE_COLUMNS
    | {name.lower(): sql_type for name, sql_type in SOURCE_SCHEMA.items()}
    | {"puyear": "int", "pumonth": "int"},
    # Staged records with no fixed schema, as JSON strings.
    "staged_records": LINEAGE_COLUMNS | {"record_json": "string"},
    # The stage's file listing.
    "stage_files": {
        "file_path": "string",
        "size_bytes": "bigint",
        "content_hash": "string",
        "last_modified": "timestamp_ntz",
    },
    "load_history": _ATTEMPT_COLUMNS,
    "bronze_trips": BRONZE_TRIPS.columns,
    # A second bronze table, whose load_id references the load attempt in file_loads.
    "loaded_trips": {"load_id": "bigint"} | BRONZE_TRIPS.columns,
    "file_loads": {"load_id": "bigint"} | _ATTEMPT_COLUMNS,
    "fare_models": FARE_MODELS.columns,
}


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(ddl(EXPORT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export as a file stream. The braces form a glob, so the path can be a single file."""
    return spark.readStream.schema(ddl(EXPORT_SCHEMAS[name])).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
