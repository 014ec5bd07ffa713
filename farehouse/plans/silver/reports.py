"""Reports on bronze-to-silver reconciliation and silver table growth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from farehouse.functions.hashing import row_hash
from farehouse.functions.numbers import round_to_cents
from farehouse.functions.wall_clock import month_start
from farehouse.operators.grouping import aggregate
from farehouse.operators.joins import MAX_BROADCAST_ROWS
from farehouse.operators.rules import passes_all, build_rule_report
from farehouse.operators.scratch import materialize
from farehouse.plans.silver.clean import CLEANING_RULES, with_time_features
from farehouse.schemas import DROPOFF, PICKUP
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import SILVER_TRIPS


def build_cleaning_report(bronze: DataFrame) -> DataFrame:
    """Count the trips that fail each cleaning rule, alone or in combination with other rules."""
    return build_rule_report(with_time_features(bronze), CLEANING_RULES)


def compute_yield_by_load(bronze: DataFrame) -> DataFrame:
    """Compute the fraction of trips dropped by cleaning, per load and vendor."""
    counts = aggregate(
        with_time_features(bronze),
        ["load_timestamp", "vendor_id"],
        "count(*) AS bronze_rows",
        f"count_if({passes_all(CLEANING_RULES)}) AS silver_rows",
    )
    return counts.selectExpr(
        "*", "(bronze_rows - silver_rows) / bronze_rows AS dropped_share"
    )


def compute_refunded_revenue(
    bronze: DataFrame, max_broadcast_rows: int = 5 * MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count refunded clean trips and sum the revenue they still add to gold, per pickup month.

    A refund is a copy of a trip with negated amounts. Cleaning drops it for its negative fare but
    keeps the original. Each refund cancels one trip, so counting both per trip key avoids matching
    individual rows. If there are at most ``max_broadcast_rows`` refunded trip keys, a broadcast
    semi join on their hashes filters out all other trips before the shuffle.
    """
    trip_key = ["vendor_id", PICKUP, DROPOFF, "pu_location_id", "do_location_id"]
    is_refund = "fare_amount < 0"
    candidates = with_time_features(bronze).filter(
        f"{passes_all(CLEANING_RULES)} OR {is_refund}"
    )
    refund_hashes = (
        bronze.filter(is_refund)
        .selectExpr(f"{row_hash(trip_key)} AS refunded")
        .distinct()
    )
    refund_hashes = materialize(refund_hashes, "refunded-rides")
    if refund_hashes.count() <= max_broadcast_rows:
        join_condition = expr(f"{row_hash(trip_key)} = refunded")
        candidates = candidates.join(
            broadcast(refund_hashes), join_condition, "left_semi"
        )
    refund_counts = aggregate(
        candidates,
        [
            *trip_key,
            "abs(fare_amount) AS fare",
            "total_amount * sign(fare_amount) AS total",
        ],
        f"least(count_if({is_refund}), count_if(NOT {is_refund})) AS refunds",
    )
    return aggregate(
        refund_counts.filter("refunds > 0"),
        [f"{month_start(PICKUP)} AS pickup_month"],
        "sum(refunds) AS refunded_trips",
        f"{round_to_cents('sum(refunds * total)')} AS refunded_revenue",
    )


def compute_growth_by_month(lake: Lakehouse) -> DataFrame:
    """Count silver rows per pickup month, before and after the table's latest write."""
    silver_table = lake[SILVER_TRIPS]
    writes = silver_table.writes()
    existing_df = silver_table.read(writes[:-1]).selectExpr(PICKUP, "false AS is_added")
    added_df = silver_table.read(writes[-1:]).selectExpr(PICKUP, "true AS is_added")
    return aggregate(
        existing_df.union(added_df),
        [f"{month_start(PICKUP)} AS pickup_month"],
        "count_if(NOT is_added) AS rows_before",
        "count_if(is_added) AS rows_added",
        "count(*) AS rows_after",
    )
