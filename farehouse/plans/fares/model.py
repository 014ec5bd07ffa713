"""The linear fare model's features, saved format and prediction columns."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from farehouse.functions.numbers import round_to_cents_half_even
from farehouse.operators.regression import Regression
from farehouse.schemas import FEATURE_COLUMNS
from farehouse.tables import PARAMETER_COLUMNS

FARE_REGRESSION = Regression(features=tuple(FEATURE_COLUMNS), label="fare_amount")
MODEL_COLUMNS = (*FARE_REGRESSION.features, FARE_REGRESSION.label)

# SQL expressions that unpack the parameters array into one column per parameter.
UNPACKED_PARAMETERS = tuple(
    f"parameters[{index}] AS {name}" for index, name in enumerate(PARAMETER_COLUMNS)
)

# Saved models use uppercase feature names.
FEATURE_NAMES = tuple(feature.upper() for feature in FARE_REGRESSION.features)


@dataclass(frozen=True)
class SavedModel:
    model_id: int
    model_name: str
    parameters: tuple[float, ...]

    @classmethod
    def from_row(cls, row: Row) -> "SavedModel":
        """Parse a model table row. Missing coefficients default to zero."""
        coefficients = json.loads(row.coefficients)
        unknown_features = sorted(coefficients.keys() - set(FEATURE_NAMES))
        if unknown_features:
            raise ValueError(
                f"model {row.model_id} uses unknown features: {unknown_features}"
            )
        slopes = (float(coefficients.get(name, 0)) for name in FEATURE_NAMES)
        return cls(row.model_id, row.model_name, (row.intercept, *slopes))


def get_latest_model(models: DataFrame) -> SavedModel | None:
    """Return the saved model with the highest ``model_id``, or None if there are no models."""
    row = models.orderBy("model_id", ascending=False).first()
    return None if row is None else SavedModel.from_row(row)


def with_prediction(trips: DataFrame, parameters: Sequence[float] | None) -> DataFrame:
    """Add an unrounded ``prediction`` column. The result is empty if ``parameters`` is None."""
    if parameters is None:
        return trips.filter("false").selectExpr("*", "double(NULL) AS prediction")
    return trips.selectExpr(
        "*", f"{FARE_REGRESSION.prediction(parameters)} AS prediction"
    )


def with_rounded_fares(predictions: DataFrame) -> DataFrame:
    """Add the actual fare, predicted fare and residual, which uses the rounded prediction."""
    rounded_df = predictions.selectExpr(
        "*",
        "fare_amount AS actual_fare",
        f"{round_to_cents_half_even('prediction')} AS predicted_fare",
    )
    return rounded_df.selectExpr(
        "*", f"{round_to_cents_half_even('actual_fare - predicted_fare')} AS residual"
    )
