"""Registry of named reports that run against a stage or a lakehouse's tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.plans.bronze import audits
from farehouse.plans.bronze.convert import extract_invalid_values
from farehouse.plans.bronze.load import load_history, read_quarantined_rows
from farehouse.plans.dashboard.datasets import compute_fare_density
from farehouse.plans.fares import challengers, scoring, training, validation
from farehouse.plans.gold import breakdowns, estimates
from farehouse.plans.medallion.run import sync_date_metrics
from farehouse.plans.silver import reports as silver_reports
from farehouse.plans.silver.clean import rebuild_quarantine
from farehouse.sources.lakehouse import Lakehouse
from farehouse.tables import BRONZE_TRIPS, FARE_MODELS, SILVER_TRIPS


@dataclass(frozen=True)
class ReportInputs:
    """Report input data. Models default to the promoted ones, falling back to the last trained."""

    lake: Lakehouse
    models_path: str | None = None

    def bronze(self) -> DataFrame:
        return self.lake[BRONZE_TRIPS].read()

    def silver(self) -> DataFrame:
        return self.lake[SILVER_TRIPS].read()

    def models(self) -> DataFrame:
        if self.models_path is not None:
            return self.lake.spark.read.parquet(self.models_path)
        promoted = self.lake[FARE_MODELS]
        return (
            promoted.read()
            if promoted.writes()
            else training.read_trained_models(self.lake)
        )

    def predicted(self) -> DataFrame:
        return scoring.predict(self.silver(), self.models())


# Each report takes a DataFrame of the stage's converted rows.
STAGE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "files": audits.build_file_report,
    "faults": lambda converted: audits.summarize_errors(
        converted.filter("is_rejected")
    ),
    "folders": lambda converted: audits.audit_partitions(
        audits.with_partition_columns(converted)
    ),
    "duplicates": audits.find_duplicate_files,
}

REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "load-history": lambda inputs: load_history(inputs.lake),
    "load-rejects": lambda inputs: extract_invalid_values(
        read_quarantined_rows(inputs.lake)
    ),
    "load-faults": lambda inputs: audits.summarize_errors(
        read_quarantined_rows(inputs.lake)
    ),
    "column-profile": lambda inputs: audits.profile_columns(inputs.bronze()),
    "repeated-trips": lambda inputs: audits.find_duplicate_trips(inputs.bronze()),
    "arrival-delays": lambda inputs: audits.compute_arrival_delays(inputs.bronze()),
    "cleaning-rules": lambda inputs: silver_reports.build_cleaning_report(
        inputs.bronze()
    ),
    "cleaning-yield": lambda inputs: silver_reports.compute_yield_by_load(
        inputs.bronze()
    ),
    "refunds": lambda inputs: silver_reports.compute_refunded_revenue(inputs.bronze()),
    "quarantine": lambda inputs: rebuild_quarantine(inputs.lake, inputs.bronze()),
    "silver-growth": lambda inputs: silver_reports.compute_growth_by_month(inputs.lake),
    "dates": lambda inputs: sync_date_metrics(inputs.lake),
    "zones": lambda inputs: breakdowns.rebuild_zone_metrics(
        inputs.lake, inputs.silver()
    ),
    "top-routes": lambda inputs: breakdowns.find_top_routes(inputs.silver()),
    "metrics-cube": lambda inputs: breakdowns.build_metrics_cube(inputs.silver()),
    "revenue-components": lambda inputs: breakdowns.compute_revenue_components(
        inputs.silver()
    ),
    "quantiles": lambda inputs: estimates.compute_hourly_quantiles(inputs.silver()),
    "distinct-routes": lambda inputs: estimates.estimate_distinct_routes(
        inputs.silver()
    ),
    "busiest-routes": lambda inputs: estimates.find_busiest_routes(inputs.silver()),
    "correlations": lambda inputs: validation.compute_feature_correlations(
        inputs.silver()
    ),
    "train-test": lambda inputs: training.build_train_test_report(inputs.silver()),
    "cross-validation": lambda inputs: validation.cross_validate(inputs.silver()),
    "monthly-backtest": lambda inputs: validation.run_monthly_backtest(inputs.silver()),
    "forward-selection": lambda inputs: validation.run_forward_selection(
        inputs.silver()
    ),
    "fit-all": lambda inputs: challengers.fit_all(inputs.silver()),
    "fit-per-zone": lambda inputs: challengers.fit_per_zone(inputs.silver()),
    "fit-least-absolute": lambda inputs: challengers.fit_least_absolute(
        inputs.silver()
    ),
    "fit-without-outliers": lambda inputs: challengers.refit_without_outliers(
        inputs.silver()
    ),
    "fit-categorical": lambda inputs: challengers.score_categorical(inputs.silver()),
    "fit-piecewise": lambda inputs: challengers.predict_piecewise(inputs.silver()),
    "model-comparison": lambda inputs: scoring.compare_models(
        inputs.silver(), inputs.models()
    ),
    "error-by-segment": lambda inputs: scoring.compute_error_by_segment(
        inputs.predicted()
    ),
    "largest-residuals": lambda inputs: scoring.find_largest_residuals(
        inputs.predicted()
    ),
    "fare-density": lambda inputs: compute_fare_density(inputs.predicted()),
}
