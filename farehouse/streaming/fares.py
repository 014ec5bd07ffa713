"""Streaming jobs for fare model scoring, monitoring and refitting."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.wall_clock import date_of
from farehouse.operators.grouping import aggregate
from farehouse.operators.regression import solve_groups
from farehouse.plans.fares.model import (
    FARE_REGRESSION,
    UNPACKED_PARAMETERS,
    with_rounded_fares,
)
from farehouse.plans.fares.scoring import RESIDUAL, predict
from farehouse.plans.silver.clean import clean_trips
from farehouse.schemas import PICKUP
from farehouse.streaming.sinks import StreamRunner, SinkTarget
from farehouse.tables import (
    FARE_ERROR_WINDOWS,
    LOAD_MOMENTS,
    MODEL_VERSIONS,
    SCORED_TRIPS,
)


def start_scoring(
    runner: StreamRunner, bronze: DataFrame, models: DataFrame
) -> StreamingQuery:
    """Append a prediction for each clean trip, using the latest model as of stream startup."""
    scored_df = with_rounded_fares(predict(clean_trips(bronze), models))
    output_df = scored_df.selectExpr(*SCORED_TRIPS.columns)
    return runner.append("fare_scoring", output_df, SinkTarget(SCORED_TRIPS))


def start_error_monitor(
    runner: StreamRunner, bronze: DataFrame, models: DataFrame, window_days: int = 7
) -> StreamingQuery:
    """Track the latest model's error over windows of ``window_days`` that slide by one day.

    State holds daily sums, which are rolled up into windows to avoid duplicating trips per window.
    """
    daily_errors = aggregate(
        predict(clean_trips(bronze), models),
        [f"{date_of(PICKUP)} AS day"],
        "count(*) AS trips",
        f"sum(abs({RESIDUAL})) AS absolute_sum",
        f"sum({RESIDUAL}) AS residual_sum",
    )

    def write_error_windows(daily_df: DataFrame) -> None:
        window_metrics = aggregate(
            daily_df.selectExpr(
                "*", f"explode(sequence(0, {window_days - 1})) AS days_back"
            ),
            ["date_sub(day, days_back) AS window_start"],
            "sum(trips) AS trips",
            "sum(absolute_sum) / sum(trips) AS mae",
            "sum(residual_sum) / sum(trips) AS mean_residual",
        )
        runner.lake[FARE_ERROR_WINDOWS].replace(window_metrics)

    return runner.keep_current("fare_error_monitor", daily_errors, write_error_windows)


def start_refit(
    runner: StreamRunner, bronze: DataFrame, min_rows: int = 50
) -> StreamingQuery:
    """Maintain one model version per load, fitted to all clean trips up to and including that load.

    State holds each load's moments, so trips are read only once and late-arriving rows from an
    earlier load update every version from that load onward.
    """

    def write_model_versions(moments: DataFrame) -> None:
        moments_table = runner.lake[LOAD_MOMENTS]
        stored_moments = moments_table.read([moments_table.replace(moments)])
        cumulative_moments = FARE_REGRESSION.running_moments(
            stored_moments, "load_timestamp", date_of("load_timestamp")
        )
        versions = solve_groups(cumulative_moments, min_rows).selectExpr(
            "*", *UNPACKED_PARAMETERS
        )
        runner.lake[MODEL_VERSIONS].replace(versions)

    moments = FARE_REGRESSION.moments(clean_trips(bronze), ["load_timestamp"])
    return runner.keep_current("fare_refit", moments, write_model_versions)
