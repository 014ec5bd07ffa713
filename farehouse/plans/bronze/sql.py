"""DuckDB SQL equivalents of the bronze queries, run against the exported tables."""

from farehouse.schemas import TRIP_COLUMNS, TRIP_FIELDS

IS_SELECTED_FILE = r"regexp_full_match(file_path, '.*puYear=2019/.*\.parquet')"

_IS_NUMERIC = r"""regexp_full_match(raw_value,
    ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"""
_IS_TIMESTAMP = r"""regexp_full_match(raw_value,
    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')"""


def _cast_bigint_sql(text_expr: str) -> str:
    return f"try_cast(round(try_cast(trim({text_expr}) AS DECIMAL(38, 18))) AS BIGINT)"


def _record_value_sql(field_name: str, sql_type: str) -> str:
    text_expr = f"(record_json ->> '$.{field_name}')"
    if sql_type == "bigint":
        return _cast_bigint_sql(text_expr)
    return f"try_cast({text_expr} AS {sql_type.removesuffix('_ntz')})"


# CTEs over the selected staged rows: `bad` holds invalid values and `bronze` holds valid rows.
WITH_LOADED = f"""
WITH chosen AS (FROM staged_trips WHERE {IS_SELECTED_FILE}),
texts AS (
    SELECT file_path, file_row, unnest(range(5)) AS place,
        unnest(['vendorid', 'pulocationid', 'dolocationid', 'paymenttype', 'improvementsurcharge'])
            AS column_name,
        unnest([vendorid, pulocationid, dolocationid, paymenttype, improvementsurcharge])
            AS raw_value
    FROM chosen
),
bad AS (
    SELECT *, CASE
        WHEN NOT {_IS_NUMERIC} THEN 'not_a_number'
        WHEN place < 4 AND {_cast_bigint_sql("raw_value")} IS NULL THEN 'out_of_range'
    END AS reason
    FROM texts WHERE raw_value IS NOT NULL AND reason IS NOT NULL
),
bronze AS (
    SELECT file_path, file_row,
        {_cast_bigint_sql("vendorid")} AS vendor_id,
        tpeppickupdatetime AS tpep_pickup_datetime,
        tpepdropoffdatetime AS tpep_dropoff_datetime,
        passengercount::BIGINT AS passenger_count,
        tripdistance AS trip_distance,
        ratecodeid AS rate_code_id,
        storeandfwdflag AS store_and_fwd_flag,
        {_cast_bigint_sql("pulocationid")} AS pu_location_id,
        {_cast_bigint_sql("dolocationid")} AS do_location_id,
        {_cast_bigint_sql("paymenttype")} AS payment_type,
        fareamount AS fare_amount,
        extra,
        mtatax AS mta_tax,
        tipamount AS tip_amount,
        tollsamount AS tolls_amount,
        try_cast(improvementsurcharge AS DOUBLE) AS improvement_surcharge,
        totalamount AS total_amount
    FROM chosen ANTI JOIN bad USING (file_path, file_row)
)"""

INVALID_VALUES = f"{WITH_LOADED} SELECT * EXCLUDE (place) FROM bad"

FILE_REPORT = f"""{WITH_LOADED},
first_bad AS (
    SELECT file_path, file_row, arg_min(column_name, place) AS bad_column FROM bad GROUP BY ALL
)
SELECT file_path,
    CASE WHEN count(bad_column) = 0 THEN 'LOADED'
        WHEN count(bad_column) = count(*) THEN 'LOAD_FAILED'
        ELSE 'PARTIALLY_LOADED' END AS status,
    count(*) AS rows_parsed,
    count(*) - count(bad_column) AS rows_loaded,
    count(bad_column) AS rows_rejected,
    min(file_row) FILTER (bad_column IS NOT NULL) AS first_error_row,
    arg_min(bad_column, file_row) FILTER (bad_column IS NOT NULL) AS first_error_column
FROM chosen LEFT JOIN first_bad USING (file_path, file_row) GROUP BY file_path
"""

PENDING_FILE_COUNTS = f"""{WITH_LOADED},
due AS (
    SELECT file_path, CASE
        WHEN file_path NOT IN (SELECT file_path FROM load_history) THEN 'new'
        WHEN EXISTS (
            FROM load_history h WHERE h.file_path = f.file_path AND h.content_hash = f.content_hash
        ) THEN 'retry'
        ELSE 'replaced'
    END AS reason
    FROM stage_files f
    ANTI JOIN (FROM load_history WHERE outcome = 'LOADED') USING (file_path, content_hash)
)
SELECT file_path, reason, count(*) AS rows_appended
FROM bronze JOIN due USING (file_path) GROUP BY ALL
"""

DUPLICATE_FILES = f"""{WITH_LOADED},
contents AS (
    SELECT file_path, count(*) AS row_count, list(trip ORDER BY trip) AS trips
    FROM (SELECT file_path, ({", ".join(TRIP_COLUMNS)}) AS trip FROM bronze) GROUP BY file_path
)
SELECT file_path, min(file_path) OVER (PARTITION BY trips) AS same_as, row_count
FROM contents QUALIFY file_path != same_as
"""

JANUARY_FILES = r"""
FROM stage_files WHERE regexp_full_match(file_path, '.*puYear=2019/puMonth=1/.*\.parquet')
"""

PARTITION_AUDIT = """
WITH placed AS (
    SELECT *, CASE WHEN pumonth IS NULL THEN NULL
        WHEN year(tpeppickupdatetime) = puyear THEN month(tpeppickupdatetime) - pumonth
        ELSE year(tpeppickupdatetime) - puyear END AS ahead
    FROM staged_trips
)
SELECT puyear, pumonth,
    count(DISTINCT file_path) AS files,
    count(*) AS total_rows,
    count(*) FILTER (ahead = 0) AS in_month_rows,
    count(*) FILTER (ahead < 0) AS earlier_rows,
    count(*) FILTER (ahead > 0) AS later_rows,
    count(*) FILTER (ahead IS NULL) AS unknown_rows,
    min(tpeppickupdatetime) AS first_pickup,
    max(tpeppickupdatetime) AS last_pickup
FROM placed GROUP BY ALL
"""

_SOURCE_FIELDS = ", ".join(
    f"('{field.source}', '{field.sql_type}')" for field in TRIP_FIELDS
)

WITH_RECORD_FIELDS = f"""
WITH source_fields(field_name, sql_type) AS (VALUES {_SOURCE_FIELDS}),
objects AS MATERIALIZED (
    FROM staged_records
    WHERE CASE WHEN json_valid(record_json) THEN json_type(record_json) = 'OBJECT' END
),
unreadable AS (FROM staged_records ANTI JOIN objects USING (file_path, file_row)),
fields AS (
    SELECT file_path, file_row, entry.key AS field_name, entry.value ->> '$' AS raw_value,
        if(entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number',
            replace(lower(entry.type), 'varchar', 'string')) AS json_type
    FROM objects, json_each(record_json) AS entry
),
faults AS (
    SELECT file_path, file_row, field_name AS column_name, CASE
        WHEN sql_type = 'string' THEN if(json_type = 'string', NULL, 'not_text')
        WHEN sql_type = 'timestamp_ntz'
            THEN if({_IS_TIMESTAMP} AND try_cast(raw_value AS TIMESTAMP) IS NOT NULL, NULL, 'not_a_time')
        WHEN NOT {_IS_NUMERIC} THEN 'not_a_number'
        WHEN sql_type = 'bigint' AND {_cast_bigint_sql("raw_value")} IS NULL THEN 'out_of_range'
    END AS reason
    FROM fields JOIN source_fields USING (field_name)
    WHERE json_type != 'null' AND reason IS NOT NULL
    UNION ALL
    SELECT file_path, file_row, NULL, 'not_an_object' FROM unreadable
)"""

_RECORD_VALUES = ", ".join(
    f"{_record_value_sql(field.source, field.sql_type)} AS {field.target}"
    for field in TRIP_FIELDS
)

LOADED_RECORDS = f"""{WITH_RECORD_FIELDS}
SELECT file_path, file_row, {_RECORD_VALUES}
FROM objects ANTI JOIN faults USING (file_path, file_row) WHERE {IS_SELECTED_FILE}
"""

RECORD_ERRORS = f"""{WITH_RECORD_FIELDS}
SELECT file_path, column_name, reason, count(*) AS bad_values, min(file_row) AS first_row
FROM faults WHERE {IS_SELECTED_FILE} GROUP BY ALL
"""

JSON_FIELD_PROFILE = f"""{WITH_RECORD_FIELDS}
SELECT file_path, field_name, json_type, count(*) AS record_count,
    field_name IN (SELECT field_name FROM source_fields) AS is_source_field
FROM fields GROUP BY file_path, field_name, json_type
UNION ALL
SELECT file_path, NULL, 'unreadable', count(*), false FROM unreadable GROUP BY file_path
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
        count(*) - count(v) AS null_rows,
        count(v) - count(f) AS non_finite_rows,
        count(f) AS finite_rows,
        count(*) FILTER (f = 0) AS zero_rows,
        count(*) FILTER (f < 0) AS negative_rows,
        count(DISTINCT f) AS distinct_values,
        min(f)::DOUBLE AS min_value,
        max(f)::DOUBLE AS max_value,
        avg(f) AS mean_value
    FROM (SELECT {name} AS v, if(isfinite(v::DOUBLE), v, NULL) AS f FROM bronze_trips)
    """ for name, sql_type in TRIP_COLUMNS.items() if sql_type in ("bigint", "double"))

DUPLICATE_TRIPS = """
SELECT * EXCLUDE (load_timestamp),
    count(*) AS copies,
    count(DISTINCT load_timestamp) AS loads,
    min(load_timestamp) AS first_load,
    max(load_timestamp) AS last_load
FROM bronze_trips GROUP BY ALL HAVING copies > 1
"""

ARRIVAL_DELAYS = """
SELECT delay_days, count(*) AS trips, max(share) AS share_arrived
FROM (
    SELECT date_diff('day', tpep_pickup_datetime::DATE, load_timestamp::DATE) AS delay_days,
        cume_dist() OVER (ORDER BY delay_days) AS share
    FROM bronze_trips WHERE tpep_pickup_datetime IS NOT NULL
)
GROUP BY delay_days
"""
