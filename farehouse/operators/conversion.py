"""Error-tolerant type conversion: rename and cast source fields, and report failed casts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.functions.casts import can_fail, failure_reason, strict_cast
from farehouse.functions.literals import identifier, text_literal
from farehouse.operators.grouping import pushdown_barrier

ERRORS_TYPE = "array<struct<column_name: string, raw_value: string, reason: string>>"


@dataclass(frozen=True)
class FieldMapping:
    """Maps a source field to a target column name and SQL type."""

    source: str
    target: str
    sql_type: str


def error_entry(column_name: str, raw_value: str, reason: str) -> str:
    """Build the SQL expression for one element of an ``errors`` array."""
    return (
        f"named_struct('column_name', string({column_name}), "
        f"'raw_value', string({raw_value}), 'reason', string({reason}))"
    )


def convert_fields(
    df: DataFrame, fields: Sequence[FieldMapping], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with ``passthrough`` columns, cast fields, ``is_rejected`` and ``errors``.

    Fields are matched by name, case-insensitively. A missing field becomes null and is not an
    error. A non-null value that fails to cast marks its row as rejected, and ``errors`` lists those
    values in field order. The array is only computed by queries that read it. Integer time columns
    specify their ``time_unit`` in the column metadata.
    """
    columns_by_name = {column.name.lower(): column for column in df.schema}
    passthrough_cols = [identifier(name) for name in passthrough]
    cast_exprs = []
    failure_conditions = []
    error_exprs = []
    for field in fields:
        target, column = identifier(field.target), columns_by_name.get(
            field.source.lower()
        )
        if column is None:
            cast_exprs.append(f"cast(NULL AS {field.sql_type}) AS {target}")
            continue
        source = identifier(column.name)
        unit = column.metadata.get("time_unit")
        cast_exprs.append(
            f"{strict_cast(source, column.dataType, field.sql_type, unit)} AS {target}"
        )
        if can_fail(column.dataType, field.sql_type):
            raw = identifier(f"_raw_{field.target}")
            cast_failed = f"({raw} IS NOT NULL AND {target} IS NULL)"
            entry = error_entry(
                text_literal(column.name), raw, failure_reason(raw, field.sql_type)
            )
            cast_exprs.append(f"string({source}) AS {raw}")
            failure_conditions.append(cast_failed)
            error_exprs.append(f"if({cast_failed}, array({entry}), array())")
    return df.selectExpr(*passthrough_cols, *cast_exprs).selectExpr(
        *passthrough_cols,
        *(identifier(field.target) for field in fields),
        f"{pushdown_barrier(' OR '.join(failure_conditions) or 'false')} AS is_rejected",
        f"cast(concat({', '.join(error_exprs) or 'array()'}) AS {ERRORS_TYPE}) AS errors",
    )
