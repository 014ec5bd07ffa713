"""Strict casts that return null instead of raising an error, for any source type.

Spark's built-in casts are both too lenient for ingestion (accepting ``NaN``, ``1d`` or a bare year
as a timestamp) and too strict (rejecting ``2.5`` as an integer), so strings are validated against
a regex first.
"""

from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from farehouse.functions.text import regexp_full_match

# An ASCII decimal number with optional space padding, sign and exponent; '.3' and '2.' are valid.
NUMERIC_PATTERN = (
    r" *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
)
# A date, a space or T separator, and a time with seconds and optional fractional seconds.
TIMESTAMP_NTZ_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"

# SQL templates that convert an epoch value in each unit to microseconds, rounding down.
TIME_UNITS = {
    "s": "try_multiply({0}, 1000000L)",
    "ms": "try_multiply({0}, 1000L)",
    "us": "{0}",
    "ns": "({0} div 1000 - int({0} % 1000 < 0))",
}
_FIRST_MICRO = -62_135_596_800_000_000
_LAST_MICRO = 253_402_300_799_999_999

_ALWAYS_CONVERTIBLE = {
    "bigint": (NullType, IntegralType),
    "double": (NullType, NumericType),
    "timestamp_ntz": (NullType, TimestampNTZType, TimestampType, DateType),
    "string": (NullType, AtomicType),
}


def can_fail(source_type: DataType, target_type: str) -> bool:
    """Return whether a cast from the source type to the target type can fail for any value."""
    return not isinstance(source_type, _ALWAYS_CONVERTIBLE[target_type])


def strict_cast(
    value: str, source_type: DataType, target_type: str, time_unit: str | None = None
) -> str:
    """Cast a value to bigint, double, timestamp_ntz or string, returning null on failure.

    Casts to bigint round half away from zero. Timezone-aware timestamps are converted to UTC. If
    ``time_unit`` is set, integers can be cast as Unix epoch timestamps within years 1 to 9999.
    """
    if isinstance(source_type, TimestampType) and target_type == "timestamp_ntz":
        return _micros_to_timestamp(f"unix_micros({value})")
    if (
        isinstance(source_type, IntegralType)
        and target_type == "timestamp_ntz"
        and time_unit
    ):
        micros = TIME_UNITS[time_unit].format(f"bigint({value})")
        return _micros_to_timestamp(
            f"if({micros} BETWEEN {_FIRST_MICRO} AND {_LAST_MICRO}, {micros}, NULL)"
        )
    if not can_fail(source_type, target_type):
        return f"cast({value} AS {target_type})"
    if isinstance(source_type, (StringType, BinaryType)):
        return _cast_from_string(f"cast({value} AS string)", target_type)
    if isinstance(source_type, FractionalType) and target_type == "bigint":
        return _round_to_bigint(value)
    return f"cast(NULL AS {target_type})"


def failure_reason(text: str, target_type: str) -> str:
    """Return the reason code for a value rejected by ``strict_cast``, given its string form."""
    if target_type == "timestamp_ntz":
        return "'not_a_time'"
    if target_type == "string":
        return "'not_text'"
    return f"if({regexp_full_match(text, NUMERIC_PATTERN)}, 'out_of_range', 'not_a_number')"


def _micros_to_timestamp(micros: str) -> str:
    """Convert epoch microseconds to timestamp_ntz.

    Uses a decimal because multiplying an interval by a double would lose microsecond precision.
    """
    seconds = f"cast({micros} AS decimal(19, 0)) * 0.000001BD"
    return f"(timestamp_ntz'1970-01-01' + cast({seconds} AS INTERVAL SECOND))"


def _round_to_bigint(value: str) -> str:
    return f"try_cast(try_cast({value} AS decimal(38, 0)) AS bigint)"


def _cast_from_string(text: str, target_type: str) -> str:
    cast_expr = f"try_cast({text} AS {target_type})"
    if target_type == "timestamp_ntz":
        return (
            f"if({regexp_full_match(text, TIMESTAMP_NTZ_PATTERN)}, {cast_expr}, NULL)"
        )
    # Fast path: most values are plain numbers, which trimming digits detects faster than the regex.
    trimmed = f"btrim({text}, '0123456789')"
    is_numeric = regexp_full_match(text, NUMERIC_PATTERN)
    if target_type == "double":
        return f"if({text} >= '0' AND {trimmed} IN ('.', '') OR {is_numeric}, {cast_expr}, NULL)"
    # The decimal cast is exact but would fully expand an exponent such as 1e-999999999, so
    # check the approximate magnitude first to skip those values.
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN {text} >= '0' AND {trimmed} = '' THEN {cast_expr}
        WHEN NOT {is_numeric} THEN NULL
        WHEN {magnitude} < 0.25D THEN 0
        WHEN {magnitude} < 1e19D THEN {_round_to_bigint(text)}
    END"""
