"""Applies saved fare models to clean trips, and shows where they err.

A model's six numbers become constants in the plan, so scoring needs no join.
"""

from pyspark.sql import DataFrame

from farehouse.functions.literals import text_literal
from farehouse.operators.grouping import stack_records, top_per_group, union_all
from farehouse.operators.scratch import create_small_df
from farehouse.plans.fares.model import (
    FARE_REGRESSION,
    SavedModel,
    get_latest_model,
    with_prediction,
    with_rounded_fares,
)
from farehouse.schemas import DROPOFF, PICKUP
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import SCORED_TRIPS

RESIDUAL = "(fare_amount - prediction)"
SEGMENTS = ("pickup_hour", "payment_type", "rate_code_id", "pu_location_id")

# As many models as one aggregation can score and still be compiled.
_MODELS_PER_PASS = 20
_SCORE_COLUMNS = {
    "model_id": "bigint",
    "model_name": "string",
    "trips": "bigint",
    "mae": "double",
    "r2_score": "double",
}


def predict(trips: DataFrame, models: DataFrame) -> DataFrame:
    """Add the newest model's ``model_id`` and ``prediction``; no rows if there is no model."""
    model = get_latest_model(models)
    predicted = with_prediction(trips, model.parameters if model else None)
    return predicted.selectExpr(
        "*", f"bigint({model.model_id if model else 'NULL'}) AS model_id"
    )


def score_trips(lake: Lakehouse, trips: DataFrame, models: DataFrame) -> DataFrame:
    """Replace the table of scored trips by the newest model's; returns it as stored."""
    table = lake[SCORED_TRIPS]
    return table.read([table.replace(with_rounded_fares(predict(trips, models)))])


def compare_models(trips: DataFrame, models: DataFrame) -> DataFrame:
    """Score every saved model on all trips, and rank them by mean absolute error."""
    passes = [create_small_df(trips.sparkSession, [], _SCORE_COLUMNS)]
    waiting = models
    while batch := waiting.orderBy("model_id").take(_MODELS_PER_PASS):
        passes.append(
            _score_model_batch(trips, [SavedModel.from_row(row) for row in batch])
        )
        if len(batch) < _MODELS_PER_PASS:
            break
        waiting = models.filter(f"model_id > {batch[-1].model_id}")
    rank = "bigint(row_number() OVER (ORDER BY mae, model_id)) AS mae_rank"
    return union_all(passes).filter("trips > 0").selectExpr("*", rank)


def compute_error_by_segment(predicted: DataFrame) -> DataFrame:
    """The scores by hour, by payment type, by rate code and by pickup zone, from one pass."""
    memberships = predicted.selectExpr("*", f"{RESIDUAL} AS residual").selectExpr(
        "fare_amount",
        "residual",
        f"posexplode(array({', '.join(SEGMENTS)})) AS (place, segment_value)",
    )
    return FARE_REGRESSION.scores(
        memberships, "residual", ["place", "segment_value"]
    ).selectExpr(
        f"array({', '.join(map(text_literal, SEGMENTS))})[place] AS segment",
        "segment_value",
        "row_count AS trips",
        "mean_residual",
        "mae",
        "r2_score",
    )


def find_largest_residuals(predicted: DataFrame, count: int = 20) -> DataFrame:
    """The trips of each pickup zone whose fares lie farthest from the prediction."""
    shown = [PICKUP, DROPOFF, "trip_distance", "passenger_count", "fare_amount"]
    trips = predicted.selectExpr("pu_location_id", *shown, f"{RESIDUAL} AS residual")
    order = ["abs(residual) DESC", *shown]
    ranked = top_per_group(trips, "pu_location_id", order, count, "residual_rank")
    return ranked.selectExpr("pu_location_id", "residual_rank", *shown, "residual")


def _score_model_batch(trips: DataFrame, models: list[SavedModel]) -> DataFrame:
    named = {f"residual_{place}": model for place, model in enumerate(models)}
    residuals = (
        f"{FARE_REGRESSION.residual(model.parameters)} AS {name}"
        for name, model in named.items()
    )
    return trips.selectExpr(FARE_REGRESSION.label, *residuals).selectExpr(
        stack_records(
            {
                "model_id": f"{model.model_id}L",
                "model_name": text_literal(model.model_name),
                "trips": "count(*)",
                "mae": FARE_REGRESSION.mae(residual),
                "r2_score": FARE_REGRESSION.r2_score(residual),
            }
            for residual, model in named.items()
        )
    )
