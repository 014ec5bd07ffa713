"""Datasets for each dashboard tab. All are small, and sorted where display order matters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.numbers import round_to_cents
from farehouse.functions.text import display_number
from farehouse.operators.grouping import aggregate, stack_records, union_all, with_total
from farehouse.plans.gold.metrics import DAILY, HOURLY, PAYMENT, MetricTable
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import MODEL_METRICS, TAXI_PREDICTIONS

SCATTER_POINTS = 5_000
SAMPLE_TABLE_ROWS = 100


@dataclass(frozen=True)
class Chart:
    """A chart that plots selected metrics of a gold table by its grouping key."""

    name: str
    table: MetricTable
    series: tuple[str, ...]


CHARTS = (
    Chart("trips_by_hour", HOURLY, ("total_trips",)),
    Chart("fare_tip_by_hour", HOURLY, ("avg_fare", "avg_tip")),
    Chart("by_day", DAILY, ("total_trips", "avg_fare")),
    Chart("by_payment", PAYMENT, ("total_trips",)),
)


def build_dashboard(lake: Lakehouse) -> dict[str, DataFrame]:
    """Build the datasets for all four tabs from the stored gold tables, keyed by name."""
    return (
        {"headline_figures": headline_figures(lake)}
        | build_metric_tabs(lake)
        | build_model_tab(lake)
    )


def build_metric_tabs(lake: Lakehouse) -> dict[str, DataFrame]:
    """Build the chart and table datasets for the hourly, daily and payment tabs."""
    return {
        "chart_points": chart_points(lake),
        "daily_table": DAILY.read(lake),
        "payment_table": PAYMENT.read(lake),
    }


def build_model_tab(lake: Lakehouse) -> dict[str, DataFrame]:
    """Build the model card, scatter plot and sample table, all empty until a model is trained."""
    preview_df = build_prediction_preview(lake[TAXI_PREDICTIONS].read_or_empty())
    return {
        "model_card": model_card(lake),
        "prediction_scatter": preview_df.select("actual_fare", "predicted_fare"),
        "prediction_sample": preview_df.filter("in_sample_table").select(
            *TAXI_PREDICTIONS.columns
        ),
    }


def chart_points(lake: Lakehouse) -> DataFrame:
    """Return all chart points in long format, with each series in its table's display order."""

    def unpivot_chart(chart_index: int, chart: Chart) -> DataFrame:
        metrics_df = lake[chart.table.spec].read()
        return metrics_df.selectExpr(
            f"{chart_index} AS chart_place",
            f"{chart.table.order[0]} AS point_place",
            f"'{chart.name}' AS chart",
            f"{chart.table.key} AS group_key",
            f"string({chart.table.name_column or chart.table.key}) AS label",
            stack_records(
                {"series": f"'{name}'", "value": f"double({name})"}
                for name in chart.series
            ),
        )

    points_df = union_all(
        unpivot_chart(index, chart) for index, chart in enumerate(CHARTS)
    )
    sorted_df = points_df.orderBy("chart_place", "series", "point_place", "group_key")
    return sorted_df.select("chart", "series", "group_key", "label", "value")


def headline_figures(lake: Lakehouse) -> DataFrame:
    """Compute total trips, average fare and revenue from the hourly table, with display strings.

    The average fare is the unweighted mean of the hourly averages, regardless of trip volume.
    Both amounts use whole cents so that floating-point error does not affect how ties are rounded.
    """
    revenue_expr = (
        "coalesce(sum(total_revenue) FILTER (WHERE NOT isnan(total_revenue)), 0)"
    )
    hourly_df = lake[HOURLY.spec].read()
    kpis_df = hourly_df.selectExpr(
        "coalesce(sum(total_trips), 0) AS total_trips",
        "try_divide(sum(rint(avg_fare * 100)), 100 * count(avg_fare)) AS avg_fare",
        f"{round_to_cents(revenue_expr)} AS total_revenue",
    )
    return kpis_df.selectExpr(
        "*",
        f"{display_number('total_trips')} AS total_trips_text",
        f"{display_number('avg_fare', 2, '$')} AS avg_fare_text",
        f"{display_number('total_revenue', 0, '$')} AS total_revenue_text",
    )


def model_card(lake: Lakehouse) -> DataFrame:
    """Return the model name, test metrics and prediction count; empty if no model is trained."""
    prediction_count = (
        lake[TAXI_PREDICTIONS].read_or_empty().selectExpr("count(*)").scalar()
    )
    metrics_df = (
        lake[MODEL_METRICS].read_or_empty().select("model_name", "mae", "r2_score")
    )
    return metrics_df.withColumn("prediction_count", prediction_count).selectExpr(
        "*",
        f"{display_number('mae', 2, '$')} AS mae_text",
        f"replace({display_number('r2_score', 4)}, ',') AS r2_text",
        f"{display_number('prediction_count')} AS prediction_count_text",
    )


def build_prediction_preview(
    predictions_df: DataFrame,
    max_points: int = SCATTER_POINTS,
    max_table_rows: int = SAMPLE_TABLE_ROWS,
) -> DataFrame:
    """Number up to ``max_points`` predictions for plotting; flag a subset for the sample table."""
    columns = list(TAXI_PREDICTIONS.columns)
    row_number_expr = f"bigint(row_number() OVER (ORDER BY xxhash64({', '.join(columns)}))) AS point_number"
    numbered_df = predictions_df.limit(max_points).selectExpr(row_number_expr, *columns)
    return numbered_df.selectExpr(
        "point_number", f"point_number <= {max_table_rows} AS in_sample_table", *columns
    )


def compute_fare_density(predictions_df: DataFrame) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted fare for all trips, using one-dollar bins."""
    bin_exprs = [
        "floor(fare_amount) AS actual_dollar",
        "floor(prediction) AS predicted_dollar",
    ]
    bins_df = with_total(
        aggregate(predictions_df, bin_exprs, "count(*) AS trips"), "trips", "all_trips"
    )
    return bins_df.withColumn("trip_share", expr("trips / all_trips")).drop("all_trips")
