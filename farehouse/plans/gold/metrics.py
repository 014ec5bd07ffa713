"""The three gold metric tables: by hour of day, by day of week and by payment type."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.text import code_label
from farehouse.operators.grouping import union_all
from farehouse.plans.gold.totals import (
    METRICS,
    roll_up_totals,
    select_metrics,
    aggregate_trip_totals,
)
from farehouse.schemas import DAY_NAMES, PAYMENT_NAMES
from farehouse.sources.lakehouse import Lakehouse, Stamp, TableSpec
from farehouse.tables import DAILY_METRICS, HOURLY_METRICS, PAYMENT_METRICS, TRIP_TOTALS


class GoldConflictError(RuntimeError):
    """Raised when merging into the gold tables would lose previously aggregated trips."""


@dataclass(frozen=True)
class MetricTable:
    """A gold table with one row per ``key`` value and the metric columns defined by ``spec``."""

    title: str
    spec: TableSpec
    key: str
    order: tuple[str, ...]
    name_column: str | None = None
    names: dict[int, str] = field(default_factory=dict)

    def rows(self, totals: DataFrame) -> DataFrame:
        """Build the table's rows from per-group totals."""
        if self.name_column:
            totals = totals.withColumn(
                self.name_column, expr(code_label(self.key, self.names))
            )
        return select_metrics(totals, self.spec.columns, rounded=True)

    def rebuild(self, lake: Lakehouse, trips: DataFrame) -> DataFrame:
        """Create or replace only this table and return the stored rows."""
        lake[self.spec].replace(self.rows(aggregate_trip_totals(trips, [self.key])))
        return self.read(lake)

    def read(self, lake: Lakehouse) -> DataFrame:
        """Read the table and sort it for display, since storage does not preserve row order."""
        return lake[self.spec].read().orderBy(*map(expr, self.order))


HOURLY = MetricTable("hourly", HOURLY_METRICS, "pickup_hour", order=("pickup_hour",))
DAILY = MetricTable(
    "daily",
    DAILY_METRICS,
    "pickup_day_of_week",
    order=("pickup_day_of_week",),
    name_column="day_name",
    names=DAY_NAMES,
)
PAYMENT = MetricTable(
    "payment",
    PAYMENT_METRICS,
    "payment_type",
    order=("-total_trips", "payment_type"),
    name_column="payment_type_name",
    names=PAYMENT_NAMES,
)
METRIC_TABLES = (HOURLY, DAILY, PAYMENT)


def compute_shared_totals(trips: DataFrame) -> DataFrame:
    """Aggregate by hour, weekday and payment type together so that one scan serves all tables."""
    return aggregate_trip_totals(trips, [table.key for table in METRIC_TABLES])


def rebuild_gold(lake: Lakehouse, trips: DataFrame, label: str = "full") -> None:
    """Create or replace the shared totals and the three metric tables from all clean trips."""
    lake[TRIP_TOTALS].replace(compute_shared_totals(trips), label)
    publish_gold(lake)


def merge_into_gold(lake: Lakehouse, new_trips: DataFrame, label: str) -> None:
    """Upsert new trips into the metric tables without reading older trips. Idempotent per label.

    Raises ``GoldConflictError`` if a table was rebuilt individually: it is not backed by the shared
    totals, so merging would lose its historical trips.
    """
    for table in METRIC_TABLES:
        last_label = lake[table.spec].last_label()
        if last_label and not Stamp.parse(last_label):
            raise GoldConflictError(
                f"{table.spec} was rebuilt alone; rebuild all three together"
            )
    lake[TRIP_TOTALS].append(compute_shared_totals(new_trips), label)
    publish_gold(lake)


def publish_gold(lake: Lakehouse) -> None:
    """Refresh stale metric tables from the stored totals in parallel."""
    totals_table = lake[TRIP_TOTALS]
    label = totals_table.stamp()
    totals = totals_table.read()

    def refresh_if_stale(table: MetricTable) -> None:
        target = lake[table.spec]
        if target.last_label() != label:
            target.replace(table.rows(roll_up_totals(totals, [table.key])), label)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(lake.spark)(refresh_if_stale), table)
            for table in METRIC_TABLES
        ]
    for future in futures:
        future.result()


def read_all_metrics(lake: Lakehouse) -> DataFrame:
    """Union the metric tables, keyed by ``metric_table``, ``group_key`` and ``group_name``."""

    def read_with_common_schema(table: MetricTable) -> DataFrame:
        df = lake[table.spec].read()
        columns = table.spec.columns
        return df.selectExpr(
            f"'{table.title}' AS metric_table",
            f"{table.key} AS group_key",
            f"string({table.name_column or 'NULL'}) AS group_name",
            "total_trips",
            *(
                name if name in columns else f"double(NULL) AS {name}"
                for name in METRICS
            ),
        )

    return union_all(map(read_with_common_schema, METRIC_TABLES))
