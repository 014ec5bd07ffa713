"""Render Python values as Spark SQL literals, identifiers and DDL."""

from collections.abc import Mapping


def identifier(name: str) -> str:
    """Quote an identifier with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return an escaped string literal, preventing variable substitution of ``${name}``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def double_literal(value: float) -> str:
    """Return a full-precision double literal for a finite number."""
    return f"{float(value)!r}D"


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and SQL types."""
    return ", ".join(
        f"{identifier(name)} {sql_type}" for name, sql_type in columns.items()
    )
