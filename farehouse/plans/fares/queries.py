"""Entry points that run the fare model jobs on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.sampling import exact_sample, exact_split
from farehouse.plans.fares import challengers, promotion, scoring, training, validation
from farehouse.plans.fares.model import MODEL_COLUMNS
from farehouse.plans.silver.queries import read_bronze, read_clean_trips
from farehouse.schemas import PICKUP
from farehouse.sources.exports import read_export
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import FARE_MODELS, MODEL_METRICS, SILVER_TRIPS, TAXI_PREDICTIONS


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "fare_models")


def read_predicted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean trips and add predictions from the latest saved model."""
    return scoring.predict(
        read_clean_trips(spark, data_dir), read_models(spark, data_dir)
    )


def build_trained_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse containing the training job's predictions and metrics tables."""
    lake = Lakehouse.scratch(spark)
    training.train_fare_model(lake, read_clean_trips(spark, data_dir))
    return lake


def trip_sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly 100,000 clean trips."""
    trips = read_clean_trips(spark, data_dir).selectExpr(*SILVER_TRIPS.columns)
    return exact_sample(trips, training.SAMPLE_SIZE, training.SEED)


def train_test_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign all clean trips to an exact 80/20 train/test split."""
    trips = read_clean_trips(spark, data_dir).selectExpr(PICKUP, *MODEL_COLUMNS)
    return exact_split(trips, training.TEST_FRACTION, training.SEED)


def fare_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its stored metrics row."""
    return build_trained_lakehouse(spark, data_dir)[MODEL_METRICS].read()


def fare_predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its stored test set predictions."""
    return build_trained_lakehouse(spark, data_dir)[TAXI_PREDICTIONS].read()


def fare_model_train_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's training and test error to detect overfitting."""
    return training.build_train_test_report(read_clean_trips(spark, data_dir))


def fare_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all clean trips with the latest saved model and return the stored predictions."""
    trips = read_clean_trips(spark, data_dir)
    models = read_models(spark, data_dir)
    return scoring.score_trips(Lakehouse.scratch(spark), trips, models)


def fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank all saved models on all clean trips."""
    return scoring.compare_models(
        read_clean_trips(spark, data_dir), read_models(spark, data_dir)
    )


def fare_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest saved model's error by hour, payment type, rate code and pickup zone."""
    return scoring.compute_error_by_segment(read_predicted_trips(spark, data_dir))


def fare_largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 trips with the largest absolute residuals in each pickup zone."""
    return scoring.find_largest_residuals(read_predicted_trips(spark, data_dir))


def fare_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation for the features and the fare."""
    return validation.compute_feature_correlations(read_clean_trips(spark, data_dir))


def fare_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model, grouped by day."""
    return validation.cross_validate(read_clean_trips(spark, data_dir))


def fare_model_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month with a model trained on all earlier months."""
    return validation.run_monthly_backtest(read_clean_trips(spark, data_dir))


def fare_model_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward feature selection and report the scores at each step."""
    return validation.run_forward_selection(read_clean_trips(spark, data_dir))


def fare_model_fit_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on all clean trips instead of a sample."""
    return challengers.fit_all(read_clean_trips(spark, data_dir))


def fare_model_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per pickup zone."""
    return challengers.fit_per_zone(read_clean_trips(spark, data_dir))


def fare_model_least_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model by minimizing mean absolute error."""
    return challengers.fit_least_absolute(read_clean_trips(spark, data_dir))


def fare_model_outlier_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop outliers and refit the linear model, returning each iteration's fit."""
    return challengers.refit_without_outliers(read_clean_trips(spark, data_dir))


def fare_model_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a model with fixed effects for hour, weekday, rate code and zone."""
    return challengers.score_categorical(read_clean_trips(spark, data_dir))


def fare_model_nonlinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares on the test days with a piecewise model segmented by tariff and speed."""
    return challengers.predict_piecewise(read_clean_trips(spark, data_dir))


def fare_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model and promote it if it outperforms the incumbent on the latest load."""
    lake = Lakehouse.scratch(spark)
    lake[FARE_MODELS].replace(read_models(spark, data_dir))
    return promotion.promote_if_better(lake, read_bronze(spark, data_dir))
