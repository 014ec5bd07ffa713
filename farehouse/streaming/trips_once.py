"""Deduplicates streamed trips, however late a meter or a reloaded file resends them.

Duplicates can arrive at any time, so batches are checked against the full history in the target
table. Streaming state would duplicate that table and shuffle all copies of a trip to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.hashing import row_hash
from farehouse.functions.wall_clock import date_of, month_start
from farehouse.operators.grouping import aggregate
from farehouse.operators.joins import MAX_BROADCAST_ROWS, null_safe_join
from farehouse.schemas import PICKUP, TRIP_COLUMNS
from farehouse.streaming.sinks import StreamRunner, SinkTarget
from farehouse.tables import DISTINCT_TRIPS


def start_trip_deduplication(runner: StreamRunner, bronze: DataFrame) -> StreamingQuery:
    """Start a stream that appends incoming trips not already in the distinct trips table.

    The first batch, often the whole backlog, has no existing trips to compare against. It is read
    in a single pass, so it is not cached.
    """
    table = runner.lake[DISTINCT_TRIPS]

    def has_history() -> bool:
        return bool(table.writes())

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        new_df = (
            find_new_trips(batch_df, table.read())
            if has_history()
            else batch_df.distinct()
        )
        # Rebalancing keeps the file count per date low while still splitting skewed dates.
        rebalanced_df = new_df.hint("rebalance", "pickup_date")
        return rebalanced_df.sortWithinPartitions("pickup_month", "pickup_date")

    target = SinkTarget(DISTINCT_TRIPS, deduplicate_batch)
    return runner.append(
        "trips_once", with_pickup_dates(bronze), target, rereads=has_history
    )


def with_pickup_dates(bronze: DataFrame) -> DataFrame:
    """Select the 17 trip columns and add ``pickup_date`` and ``pickup_month``."""
    date_exprs = (
        f"{date_of(PICKUP)} AS pickup_date",
        f"{month_start(PICKUP)} AS pickup_month",
    )
    return bronze.selectExpr(*TRIP_COLUMNS, *date_exprs)


def find_new_trips(
    batch_df: DataFrame,
    existing_df: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the batch's distinct trips that are not in ``existing_df``, matching all 17 columns.

    Existing trips are partitioned by month and sorted by date, so the scan prunes months and dates
    absent from the batch. For a small batch, a broadcast semi-join on row hashes filters the
    remaining candidates before the shuffle.
    """
    day_counts = dict(
        aggregate(batch_df, ["unix_date(pickup_date) AS day"], "count(*)").collect()
    )
    dates = [f"date_from_unix_date({day})" for day in day_counts if day is not None]
    months = ", ".join(f"trunc({date}, 'month')" for date in dates)
    filters = [
        f"pickup_month IN ({months}) AND pickup_date IN ({', '.join(dates)})"
    ] * bool(dates)
    filters += ["pickup_month IS NULL"] * (None in day_counts)
    candidates_df = existing_df.filter(" OR ".join(filters) or "false")
    if sum(day_counts.values()) <= max_broadcast_rows:
        trip_hash = row_hash(TRIP_COLUMNS)
        hashes_df = broadcast(batch_df.selectExpr(f"{trip_hash} AS arrived"))
        candidates_df = candidates_df.join(
            hashes_df, expr(f"{trip_hash} = arrived"), "left_semi"
        )
    return null_safe_join(
        batch_df.distinct(), candidates_df, list(TRIP_COLUMNS), "left_anti"
    )
