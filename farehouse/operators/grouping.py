"""Grouping and reshaping with SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group and aggregate using SQL expressions. With no keys, always return one row."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def stack_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that emits one row per record; records map column names to SQL."""
    structs = (
        ", ".join(f"'{name}', {sql}" for name, sql in record.items())
        for record in records
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )


def pushdown_barrier(expr: str) -> str:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, so they are
    re-evaluated for every reference. It cannot push a filter below the generator of its column.
    """
    return f"explode(array({expr}))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def top_per_group(
    df: DataFrame, key: str, order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so even a heavily
    skewed group shuffles at most ``n`` rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(order_by)})"
    top_df = df.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )
    return top_df.withColumn(rank_col, F.expr(f"bigint({rank_col})"))


def with_total(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a column's grand total, using a scalar subquery to avoid a single-partition window."""
    return df.withColumn(output_col, df.selectExpr(f"sum({input_col})").scalar())
