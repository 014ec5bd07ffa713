"""Layer and schema definitions for every table the jobs maintain."""

from farehouse.operators.conversion import ERRORS_TYPE
from farehouse.schemas import FEATURE_COLUMNS, LINEAGE_COLUMNS, PICKUP, TRIP_COLUMNS
from farehouse.sources.lakehouse import TableSpec


def _doubles(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def _bigints(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


BRONZE_TRIPS = TableSpec(
    "bronze", "trips", TRIP_COLUMNS | {"load_timestamp": "timestamp_ntz"}
)

# The same table with lineage columns, which are null for rows loaded without lineage.
BRONZE_TRIPS_WITH_LINEAGE = TableSpec(
    "bronze",
    "trips",
    LINEAGE_COLUMNS | BRONZE_TRIPS.columns,
    unlisted=(*LINEAGE_COLUMNS,),
)

# The same table with lineage columns and the ID of the file load attempt that wrote each row.
BRONZE_TRIPS_WITH_LOAD_ID = TableSpec(
    "bronze",
    "trips",
    _bigints("load_id") | BRONZE_TRIPS_WITH_LINEAGE.columns,
    unlisted=("load_id", *LINEAGE_COLUMNS),
)

LOAD_LOG = TableSpec(
    "bronze",
    "load_log",
    {
        "file_path": "string",
        "content_hash": "string",
        "attempted_at": "timestamp_ntz",
        "outcome": "string",
        "reason": "string",
        "problem": "string",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
        "load_id": "bigint",
        "size_bytes": "bigint",
        "last_modified": "timestamp_ntz",
    },
)

# One row per file load attempt by the direct-to-gold stream. A null `problem` means success.
STREAMED_FILES = TableSpec(
    "bronze",
    "streamed_files",
    {
        "file_path": "string",
        "size_bytes": "bigint",
        "row_count": "bigint",
        "problem": "string",
        "layout": "string",
        "folder_entries": "bigint",
    },
    unlisted=("layout", "folder_entries"),
)

LOAD_REJECTS = TableSpec(
    "bronze",
    "load_rejects",
    LINEAGE_COLUMNS | {"record": "variant", "errors": ERRORS_TYPE},
)

RETRACTED_LOADS = TableSpec(
    "bronze",
    "retracted_loads",
    {"load_id": "bigint", "file_path": "string", "row_count": "bigint"},
)

DISTINCT_TRIPS = TableSpec(
    "bronze",
    "distinct_trips",
    TRIP_COLUMNS | {"pickup_date": "date", "pickup_month": "date"},
    partition="pickup_month",
)

SILVER_TRIPS = TableSpec(
    "silver",
    "trips",
    TRIP_COLUMNS
    | _bigints("pickup_hour", "pickup_day_of_week", "trip_duration_minutes"),
)

SILVER_QUARANTINE = TableSpec(
    "silver", "quarantine", BRONZE_TRIPS.columns | {"failed_rules": "string"}
)

LATE_TRIPS = TableSpec(
    "silver", "late_trips", BRONZE_TRIPS.columns | {"hour_start": "timestamp_ntz"}
)

# Maps each measure name used in the metrics to its silver source column.
MEASURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "tip": "tip_amount",
    "duration_minutes": "trip_duration_minutes",
    "total_amount": "total_amount",
}

# Unrounded sums and counts: unlike averages, they are additive across loads and groups.
TOTAL_COLUMNS = (
    _bigints("total_trips")
    | _doubles(*(f"{measure}_sum" for measure in MEASURES))
    | _bigints(*(f"{measure}_count" for measure in MEASURES))
)

TRIP_TOTALS = TableSpec(
    "gold",
    "trip_totals",
    _bigints("pickup_hour", "pickup_day_of_week", "payment_type") | TOTAL_COLUMNS,
)

RETRACTED_TOTALS = TableSpec(
    "gold", "retracted_totals", _bigints("load_id") | TRIP_TOTALS.columns
)

HOURLY_METRICS = TableSpec(
    "gold",
    "hourly_trip_metrics",
    _bigints("pickup_hour", "total_trips")
    | _doubles(
        "avg_fare", "avg_distance", "avg_tip", "avg_duration_minutes", "total_revenue"
    ),
)

DAILY_METRICS = TableSpec(
    "gold",
    "daily_trip_metrics",
    {"pickup_day_of_week": "bigint", "day_name": "string", "total_trips": "bigint"}
    | _doubles("avg_fare", "avg_distance", "avg_total_amount", "total_revenue"),
)

PAYMENT_METRICS = TableSpec(
    "gold",
    "payment_type_metrics",
    {"payment_type": "bigint", "payment_type_name": "string", "total_trips": "bigint"}
    | _doubles("avg_fare", "avg_tip", "total_revenue"),
)

DATE_METRICS = TableSpec(
    "gold",
    "date_trip_metrics",
    {"pickup_date": "date", "last_load": "string"}
    | _doubles("avg_fare", "avg_distance", "total_revenue")
    | TOTAL_COLUMNS,
    key="pickup_date",
)

ZONE_METRICS = TableSpec(
    "gold",
    "zone_trip_metrics",
    _bigints("pu_location_id", "total_trips")
    | _doubles(
        "avg_fare", "avg_distance", "avg_tip", "avg_duration_minutes", "total_revenue"
    )
    | {"trip_share": "double", "busiest_hour": "bigint"},
)

CLOCK_HOUR_METRICS = TableSpec(
    "gold",
    "clock_hour_metrics",
    {"hour_start": "timestamp_ntz"}
    | _bigints("on_time_trips", "late_trips")
    | _doubles("avg_fare", "total_revenue"),
)

TAXI_PREDICTIONS = TableSpec(
    "gold",
    "taxi_predictions",
    FEATURE_COLUMNS | _doubles("actual_fare", "predicted_fare", "residual"),
)

MODEL_METRICS = TableSpec(
    "gold",
    "model_metrics",
    {
        "model_name": "string",
        "mae": "double",
        "r2_score": "double",
        "features": "string",
        "intercept": "double",
        "coefficients": "string",
        "training_rows": "bigint",
        "test_rows": "bigint",
    },
)

SCORED_TRIPS = TableSpec(
    "gold",
    "scored_trips",
    {"model_id": "bigint", PICKUP: "timestamp_ntz"} | TAXI_PREDICTIONS.columns,
)

# Linear fare model parameters as they appear in reports.
PARAMETER_COLUMNS = _doubles("intercept", *(f"coef_{name}" for name in FEATURE_COLUMNS))

# Saved linear fare models; the coefficients are a JSON object keyed by feature name.
FARE_MODELS = TableSpec(
    "gold",
    "fare_models",
    {
        "model_id": "bigint",
        "model_name": "string",
        "features": "string",
        "intercept": "double",
        "coefficients": "string",
    },
)

MODEL_PROMOTIONS = TableSpec(
    "gold",
    "model_promotions",
    {"test_load": "string", "model_role": "string"}
    | _bigints("training_rows", "test_rows")
    | PARAMETER_COLUMNS
    | _doubles("mae", "r2_score")
    | {"is_current": "boolean"},
)

LOAD_MOMENTS = TableSpec(
    "gold",
    "fare_load_moments",
    {"load_timestamp": "timestamp_ntz", "moments": "array<double>"},
)

MODEL_VERSIONS = TableSpec(
    "gold",
    "fare_model_versions",
    {"load_timestamp": "timestamp_ntz", "training_rows": "bigint"} | PARAMETER_COLUMNS,
)

FARE_ERROR_WINDOWS = TableSpec(
    "gold",
    "fare_error_windows",
    {"window_start": "date", "trips": "bigint"} | _doubles("mae", "mean_residual"),
)

ALL_TABLES = (
    BRONZE_TRIPS,
    LOAD_LOG,
    STREAMED_FILES,
    LOAD_REJECTS,
    RETRACTED_LOADS,
    DISTINCT_TRIPS,
    SILVER_TRIPS,
    SILVER_QUARANTINE,
    LATE_TRIPS,
    TRIP_TOTALS,
    RETRACTED_TOTALS,
    HOURLY_METRICS,
    DAILY_METRICS,
    PAYMENT_METRICS,
    DATE_METRICS,
    ZONE_METRICS,
    CLOCK_HOUR_METRICS,
    TAXI_PREDICTIONS,
    MODEL_METRICS,
    SCORED_TRIPS,
    FARE_MODELS,
    MODEL_PROMOTIONS,
    LOAD_MOMENTS,
    MODEL_VERSIONS,
    FARE_ERROR_WINDOWS,
)
