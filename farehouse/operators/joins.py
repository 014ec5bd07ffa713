"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from farehouse.functions.literals import identifier
from farehouse.operators.scratch import materialize

# Broadcast threshold in rows, assuming only a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's join keys."""
    key_cols = [identifier(key) for key in keys]
    condition = " AND ".join(f"_left.{name} <=> _right.{name}" for name in key_cols)
    joined = left.alias("_left").join(right.alias("_right"), expr(condition), how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.selectExpr("_left.*", f"_right.* EXCEPT ({', '.join(key_cols)})")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key, using null-safe equality.

    A lookup of up to ``broadcast_limit`` rows is broadcast in full. For a larger one, only the
    entries for the ``broadcast_limit`` most frequent keys are broadcast. The remaining rows are
    shuffled, and none of their keys can account for more than ``1 / broadcast_limit`` of the input.
    """
    if lookup_df.count() <= broadcast_limit:
        return null_safe_join(df, broadcast(lookup_df), keys, "left")
    key_counts = df.groupBy(*keys).agg(expr("count(*) AS _rows"))
    hot_keys = key_counts.orderBy(desc("_rows")).limit(broadcast_limit).drop("_rows")
    hot_keys = broadcast(materialize(hot_keys, "busiest-keys"))
    hot_df = null_safe_join(df, hot_keys, keys, "left_semi")
    hot_lookup_df = broadcast(null_safe_join(lookup_df, hot_keys, keys, "left_semi"))
    remaining_df = null_safe_join(df, hot_keys, keys, "left_anti")
    return null_safe_join(hot_df, hot_lookup_df, keys, "left").unionByName(
        null_safe_join(remaining_df, lookup_df, keys, "left")
    )
