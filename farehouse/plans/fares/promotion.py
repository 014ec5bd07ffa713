"""Retrain the fare model and promote it only if it outperforms the latest saved model."""

import json

from pyspark.sql import DataFrame

from farehouse.operators.normal_equations import solve
from farehouse.operators.scratch import create_small_df
from farehouse.plans.bronze.newest import LatestLoadSplit, split_latest_load
from farehouse.plans.fares.model import (
    FARE_REGRESSION,
    FEATURE_NAMES,
    SavedModel,
    get_latest_model,
)
from farehouse.plans.fares.training import MODEL_NAME
from farehouse.plans.silver.clean import clean_trips
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import FARE_MODELS, MODEL_PROMOTIONS, PARAMETER_COLUMNS


def promote_if_better(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Train on earlier loads, evaluate on the latest, and return both models' stored scores.

    The candidate is promoted if its MAE is lower; a tie keeps the incumbent. The decision is
    written before the model, both under the latest load's label, so reruns and restarts are
    idempotent. No decision is recorded if the training or test set is empty.
    """
    load = split_latest_load(bronze)
    models_table = lake[FARE_MODELS]
    promotions_table = lake[MODEL_PROMOTIONS]
    incumbent = get_latest_model(models_table.read_or_empty())
    write = next(
        (write for write in promotions_table.writes() if write.label == load.label),
        None,
    )
    if write is None:
        evaluation_df = create_small_df(
            lake.spark, _evaluate_candidate(load, incumbent), MODEL_PROMOTIONS.columns
        )
        write = promotions_table.append(evaluation_df, load.label)
    decision_df = promotions_table.read([write])
    for promoted_model in decision_df.filter(
        "is_current AND model_role = 'candidate'"
    ).collect():
        intercept, *slopes = (promoted_model[name] for name in PARAMETER_COLUMNS)
        model_id = incumbent.model_id + 1 if incumbent else 1
        coefficients = json.dumps(dict(zip(FEATURE_NAMES, slopes)))
        row = model_id, MODEL_NAME, json.dumps(FEATURE_NAMES), intercept, coefficients
        models_table.append(
            create_small_df(lake.spark, [row], FARE_MODELS.columns), load.label
        )
    return decision_df.drop("test_load")


def _evaluate_candidate(
    load: LatestLoadSplit, incumbent: SavedModel | None
) -> list[tuple]:
    """Fit the candidate on earlier loads and evaluate both models on the latest, one pass each."""
    moments = FARE_REGRESSION.total_moments(clean_trips(load.older_rows))
    if moments is None:
        return []
    models = [("incumbent", None, incumbent.parameters)] if incumbent else []
    models.append(("candidate", int(moments[0]), solve(moments)))
    residuals = [FARE_REGRESSION.residual(parameters) for *_, parameters in models]
    score_exprs = (
        f"struct({FARE_REGRESSION.mae(r)} AS mae, {FARE_REGRESSION.r2_score(r)} AS r2_score)"
        for r in residuals
    )
    test_rows, *scores = (
        clean_trips(load.rows).selectExpr("count(*)", *score_exprs).first()
    )
    if not test_rows:
        return []
    best_score = min(scores, key=lambda score: score.mae)
    return [
        (
            load.label,
            role,
            training_rows,
            test_rows,
            *parameters,
            *score,
            score is best_score,
        )
        for (role, training_rows, parameters), score in zip(models, scores)
    ]
