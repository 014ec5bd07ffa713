"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from farehouse.plans.bronze import queries as bronze
from farehouse.plans.dashboard import queries as dashboard
from farehouse.plans.fares import queries as fares
from farehouse.plans.gold import queries as gold
from farehouse.plans.gold.metrics import PAYMENT
from farehouse.plans.gold.totals import aggregate_trip_totals
from farehouse.plans.silver import queries as silver
from farehouse.streaming.trips_once import find_new_trips, with_pickup_dates
from farehouse.tables import DISTINCT_TRIPS
from tests.builders import make_dataframe, make_trip

ONE_PASS_QUERIES = [
    bronze.stage_folder_audit,
    bronze.stage_duplicate_files,
    bronze.record_field_census,
    bronze.bronze_record_faults,
    bronze.bronze_load_file_report,
    bronze.bronze_column_profile,
    silver.silver_rule_report,
    silver.silver_yield_by_load,
    gold.gold_top_routes,
    gold.gold_metrics_cube,
    gold.gold_revenue_components,
    gold.approx_distinct_routes,
    fares.fare_model_comparison,
    fares.fare_error_by_segment,
    fares.fare_feature_correlations,
]


@pytest.fixture(scope="module")
def static(spark):
    """Return a session with AQE disabled, so physical plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("query", ONE_PASS_QUERIES)
def test_query_scans_once_and_partially_aggregates_before_shuffle(
    static, awkward_dir, plan_of, query
):
    plan = plan_of(query(static, awkward_dir))
    above_scan, _ = plan.split("FileScan")
    assert "partial_" in above_scan.rsplit("Exchange", 1)[1]
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)


def test_cleaning_filters_are_pushed_down_and_unused_columns_pruned(
    static, awkward_dir, plan_of
):
    trips_df = silver.read_clean_trips(static, awkward_dir)
    plan_prefix, read_schema = plan_of(
        PAYMENT.rows(aggregate_trip_totals(trips_df, [PAYMENT.key]))
    ).split("ReadSchema")
    assert (
        "LessThan(fare_amount,500.0)" in plan_prefix
        and "GreaterThan(trip_distance,0.0)" in plan_prefix
    )
    assert len(re.findall(r"\w+:\w+", read_schema)) == 8


@pytest.mark.parametrize(
    "query", [gold.approx_busiest_routes, dashboard.dashboard_fare_density]
)
def test_share_of_total_reuses_group_by_exchange(static, awkward_dir, capsys, query):
    query(static, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReusedExchange" in plan and "Window" not in plan


def test_largest_residuals_applies_partial_top_k_before_shuffle(
    static, awkward_dir, plan_of
):
    below_shuffle = plan_of(fares.fare_largest_residuals(static, awkward_dir)).split(
        "Exchange"
    )[1]
    assert re.search(r"WindowGroupLimit.*20, Partial", below_shuffle)


def test_each_record_is_parsed_once(static, awkward_dir, plan_of):
    assert (
        plan_of(bronze.bronze_record_faults(static, awkward_dir)).count("parseJson(")
        == 1
    )


def test_refunded_revenue_applies_broadcast_semi_join_before_shuffle(
    static, awkward_dir, plan_of
):
    plan = plan_of(silver.silver_refunded_revenue(static, awkward_dir))
    below_shuffle = plan.rsplit("Exchange hashpartitioning", 1)[1]
    assert re.search(r"(?s)partial_.*BroadcastHashJoin.*LeftSemi", below_shuffle)


def test_sketches_are_built_from_preaggregated_route_counts(
    static, awkward_dir, plan_of
):
    below_shuffle = plan_of(gold.approx_distinct_routes(static, awkward_dir)).rsplit(
        "Exchange", 1
    )[1]
    assert "HashAggregate" in below_shuffle and not re.search(
        "ObjectHash|Sort", below_shuffle
    )


def test_quantiles_avoid_single_task_sort_per_hour(static, awkward_dir, plan_of):
    plan = plan_of(gold.approx_trip_quantiles(static, awkward_dir))
    [partition_keys] = re.findall(r"windowspecdefinition\((.*?)value#\d+ ASC", plan)
    assert "unit#" in partition_keys and "percentile" not in plan


def test_find_new_trips_prunes_partitions_to_batch_months(spark, lake, plan_of):
    table = lake[DISTINCT_TRIPS]
    for label in ("first", "second"):
        table.append(
            with_pickup_dates(
                make_dataframe(spark, [make_trip(), make_trip("2019-02-03 10:00")])
            ),
            label,
        )
    plan = plan_of(
        find_new_trips(
            with_pickup_dates(make_dataframe(spark, [make_trip("2019-02-04 10:00")])),
            table.read(),
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*pickup_month#\d+ = 2019-02-01", plan)
