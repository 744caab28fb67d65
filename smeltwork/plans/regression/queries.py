"""Entry points for the regression jobs, each run on the records in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltwork.plans.regression import diagnostics, estimates, predictions, timeline
from smeltwork.plans.tabular.queries import read_records
from smeltwork.plans.tabular.records import bronze_to_gold
from smeltwork.sources.store import Store


def _read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_to_gold(read_records(spark, data_dir))


def dataset_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear regression per dataset and return its coefficients by term, handling collinear features."""
    return estimates.fit_dataset_coefficients(_read_gold(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the gold columns for each dataset."""
    return estimates.compute_correlations(_read_gold(spark, data_dir))


def pooled_weighted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pooled coefficients, weighting each dataset by the inverse of its known noise variance."""
    return estimates.fit_pooled_coefficients(_read_gold(spark, data_dir))


def coefficient_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per dataset whether the fitted coefficients agree with the true coefficients."""
    return estimates.check_coefficient_recovery(_read_gold(spark, data_dir))


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lasso path to show which coefficients remain nonzero as the L1 penalty increases."""
    return estimates.fit_lasso_path(_read_gold(spark, data_dir))


def huber_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust Huber regression on all complete rows of each dataset."""
    return estimates.fit_huber_models(read_records(spark, data_dir))


def reweighted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate one shared model and each period's noise variance."""
    return estimates.estimate_period_variances(_read_gold(spark, data_dir))


def residuals_and_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gold row with its dataset's model and measure its influence on the fit."""
    return diagnostics.compute_influence(_read_gold(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per dataset how much the MSE increases when each input is excluded."""
    return diagnostics.ablate_inputs(_read_gold(spark, data_dir))


def height_bounds_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row retention and regression error under several height bounds."""
    return diagnostics.sweep_height_bounds(read_records(spark, data_dir))


def bootstrap_mse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each dataset's MSE."""
    return diagnostics.bootstrap_error_intervals(_read_gold(spark, data_dir))


def variance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to check whether the estimated noise variance increases over time."""
    return timeline.fit_variance_trend(_read_gold(spark, data_dir))


def rolling_window_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the regression over a rolling window of three periods."""
    return timeline.fit_rolling_windows(
        _read_gold(spark, data_dir), read_records(spark, data_dir)
    )


def next_period_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each period's prediction error using a model trained on all earlier periods."""
    return timeline.backtest(_read_gold(spark, data_dir))


def noise_assumption_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per dataset whether the noise is normal and homoscedastic, so that a single variance describes it."""
    return diagnostics.compute_residual_diagnostics(_read_gold(spark, data_dir))


def structural_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Chow tests for structural breaks between adjacent periods."""
    return timeline.run_chow_tests(_read_gold(spark, data_dir))


def cross_validated_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's out-of-sample error and select its ridge penalty by cross-validation."""
    return predictions.cross_validate_ridge(_read_gold(spark, data_dir))


def predict_missing_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store one model per dataset, then use them to predict missing target values."""
    store = Store.scratch(spark)
    predictions.train_models(store, _read_gold(spark, data_dir))
    return predictions.predict_missing(store, read_records(spark, data_dir))


def nonlinear_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model with a nonlinear one on held-out rows."""
    return predictions.compare_with_quadratic(_read_gold(spark, data_dir))
