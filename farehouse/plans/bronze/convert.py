"""Convert staged rows and JSON records to the typed trip schema.

Both conversions return a *converted* DataFrame: the lineage columns, the 17 typed trip columns,
``is_rejected`` and ``errors``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.functions.literals import ddl
from farehouse.operators.conversion import FieldMapping, convert_fields, error_entry
from farehouse.operators.grouping import pushdown_barrier, union_all
from farehouse.schemas import LINEAGE_COLUMNS, TRIP_FIELDS


def convert_rows(
    staged_dfs: Sequence[DataFrame], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert and union staged DataFrames, each of which may have a different schema."""
    return union_all(
        convert_fields(df, TRIP_FIELDS, [*LINEAGE_COLUMNS, *extra_cols])
        for df in staged_dfs
    )


def get_rejected_rows(staged_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the staged rows that fail conversion so they can be quarantined.

    ``record`` preserves the source row's original values and types. It is stored as a variant so
    that one table can hold rows of any source schema.
    """
    source_dfs = [df.selectExpr("*", "struct(*) AS source_row") for df in staged_dfs]
    return union_all(
        convert_rows([df], ["source_row"])
        .filter("is_rejected")
        .selectExpr(
            *LINEAGE_COLUMNS, "to_variant_object(source_row) AS record", "errors"
        )
        for df in source_dfs
    )


def extract_invalid_values(rejected_df: DataFrame) -> DataFrame:
    """Return one row per invalid value: lineage, ``column_name``, ``raw_value`` and ``reason``."""
    # Rejected rows always have errors; plain `inline` would recompute them for an emptiness check.
    return rejected_df.selectExpr(*LINEAGE_COLUMNS, "inline_outer(errors)")


def get_accepted_rows(converted_df: DataFrame) -> DataFrame:
    """Return the valid rows, all with ``load_timestamp`` set to the query's execution time."""
    timestamp_expr = "localtimestamp() AS load_timestamp"
    return converted_df.filter("NOT is_rejected").selectExpr(
        "* EXCEPT (is_rejected, errors)", timestamp_expr
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each record into a ``fields`` variant, or null if it is not one valid JSON object.

    ``from_json`` accepts some malformed input, and even ``try_parse_json`` ignores anything after
    the first value. The record is therefore parsed as the first element of a two-element array, so
    trailing content either fails parsing or adds elements. The second element is a random sentinel
    that detects records that close the array early.
    """
    sentinel = uuid.uuid4().hex
    wrapped_expr = f"""concat('[', record_json, ',"{sentinel}"]')"""
    parsed_expr = f"try_cast(try_parse_json({wrapped_expr}) AS array<variant>)"
    is_single_value = f"size(parsed) = 2 AND string(get(parsed, 1)) = '{sentinel}'"
    is_object = f"{is_single_value} AND try_cast(parsed[0] AS struct<>) IS NOT NULL"
    fields_expr = pushdown_barrier(f"if({is_object}, parsed[0], NULL)")
    return (
        records_df.selectExpr("*", f"{parsed_expr} AS parsed")
        .selectExpr("*", f"{fields_expr} AS fields")
        .drop("parsed")
    )


def convert_records(records_df: DataFrame) -> DataFrame:
    """Convert JSON records by exact field name, preserving the raw text in ``record``.

    Numeric fields accept JSON numbers or strings. A boolean, array or object cast to string never
    parses as a number or timestamp, so only string fields need an explicit JSON type check.
    """
    error_checks = {
        "fields IS NULL": error_entry("NULL", "record_json", "'not_an_object'")
    }
    for name in (field.source for field in TRIP_FIELDS if field.sql_type == "string"):
        is_wrong_type = f"{_json_type_sql(name)} NOT IN ('STRING', 'VOID')"
        error_checks[is_wrong_type] = error_entry(
            f"'{name}'", f"texts.{name}", "'not_text'"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {error}" for condition, error in error_checks.items()
    )
    string_schema = ddl({field.source: "string" for field in TRIP_FIELDS})
    raw_fields_df = (
        parse_records(records_df)
        .selectExpr("*", f"cast(fields AS struct<{string_schema}>) AS texts")
        .selectExpr(
            *LINEAGE_COLUMNS,
            "cast(record_json AS variant) AS record",
            f"CASE {when_clauses} END AS fault",
            *(f"{_field_text_sql(field)} AS {field.source}" for field in TRIP_FIELDS),
        )
    )
    return convert_rows([raw_fields_df], ["record", "fault"]).selectExpr(
        "* EXCEPT (fault, is_rejected, errors)",
        "fault IS NOT NULL OR is_rejected AS is_rejected",
        "if(fault IS NULL, errors, array_append(errors, fault)) AS errors",
    )


def _json_type_sql(field_name: str) -> str:
    return f"schema_of_variant(variant_get(fields, '$.{field_name}'))"


def _field_text_sql(field: FieldMapping) -> str:
    """Build SQL for a field's string value, rewriting double overflow as a numeric literal."""
    text_expr = f"texts.{field.source}"
    if field.sql_type != "double":
        return text_expr
    is_overflow = f"endswith({text_expr}, 'Infinity') AND {_json_type_sql(field.source)} = 'DOUBLE'"
    return f"if({is_overflow}, replace({text_expr}, 'Infinity', '1e999'), {text_expr})"
