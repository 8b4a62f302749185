"""Queries on the naive baseline forecast: evaluation, error analysis and inventory planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.chains import refresh_and_evaluate
from shelfcast.jobs.planning import publish_inventory_plan
from shelfcast.jobs.reports import evaluate_baseline, write_error_report
from shelfcast.operators import errors, naive, sketches, splits
from shelfcast.operators.inventory import (
    backtest_reorder_points,
    compute_reorder_points,
)
from shelfcast.operators.patterns import classify_demand_patterns
from shelfcast.operators.splits import LONG_HISTORY_SPLIT_CONFIG, TEST
from shelfcast.plans import inputs
from shelfcast.plans.datasets import save_default_datasets
from shelfcast.schemas import EXPORTS, LEAD_TIMES, LINE_ITEMS, TARGET, WEEKLY
from shelfcast.session import materialize, create_scratch_folder


def _get_test_rows(weekly_df: DataFrame) -> DataFrame:
    return splits.filter_split(splits.split_per_sku(weekly_df), TEST)


def _score_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    test_df = _get_test_rows(inputs.weekly(spark, data_dir))
    return naive.score_naive(
        test_df.select(*WEEKLY.columns, naive.BASELINE_RULE, TARGET)
    )


def baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall error on the saved test set and the ten SKUs with the highest error."""
    return evaluate_baseline(save_default_datasets(spark, data_dir))


def error_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all error reports for the saved test set and return the run summary."""
    _, test_df = save_default_datasets(spark, data_dir).train_and_test()
    return write_error_report(naive.score_naive(test_df), create_scratch_folder(spark))


def invoices_to_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the invoice exports and return the error per SKU."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    return refresh_and_evaluate(
        warehouse, inputs.get_table_path(data_dir, EXPORTS), LONG_HISTORY_SPLIT_CONFIG
    )


def baseline_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every test row with its forecast and errors."""
    return _score_test_set(spark, data_dir).drop(naive.BASELINE_RULE)


def sku_error_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand and error metrics for each SKU in the test set."""
    return errors.sku_scorecard(_score_test_set(spark, data_dir))


def worst_and_best_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen worst and fifteen best SKUs by MAE."""
    return errors.get_worst_and_best_skus(
        materialize(sku_error_scorecard(spark, data_dir))
    )


def largest_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty forecasts with the largest absolute error, with their weekly price and promotion data."""
    return errors.largest_errors(_score_test_set(spark, data_dir))


def worst_sku_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows of the SKU with the highest MAE."""
    return errors.worst_sku_rows(materialize(_score_test_set(spark, data_dir)))


def first_skus_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals and forecasts for the first four SKUs, for spot checks."""
    return errors.first_sku_rows(materialize(_score_test_set(spark, data_dir)))


def abs_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and five-number summary of the absolute error."""
    return errors.error_summary(
        materialize(_score_test_set(spark, data_dir).select("abs_error"))
    )


def abs_error_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each absolute error value."""
    return errors.error_value_counts(_score_test_set(spark, data_dir))


def abs_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of absolute errors with twenty equal-width bins."""
    return errors.error_histogram(
        materialize(_score_test_set(spark, data_dir).select("abs_error"))
    )


def actual_vs_predicted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for a scatter plot of actual versus predicted demand."""
    return errors.scatter_points(
        materialize(_score_test_set(spark, data_dir).select(TARGET, "prediction"))
    )


def error_by_promo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for weeks with and without a promotion."""
    return errors.error_by_promotion(_score_test_set(spark, data_dir))


def error_by_discount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics by discount bucket."""
    return errors.error_by_discount(_score_test_set(spark, data_dir))


def weekly_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and the actual and forecast totals for each week."""
    return errors.error_by_week(_score_test_set(spark, data_dir))


def error_by_promo_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of error from promotion starts and ends that the forecast does not account for."""
    weekly_df = errors.with_adjacent_promo_flags(inputs.weekly(spark, data_dir))
    return errors.compute_error_by_promotion_change(
        naive.score_naive(_get_test_rows(weekly_df))
    )


def error_by_demand_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics by demand pattern."""
    patterns_df = classify_demand_patterns(inputs.weekly(spark, data_dir))
    return errors.compute_error_by_sku_class(
        _score_test_set(spark, data_dir), patterns_df, "pattern"
    )


def naive_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six lag and moving-average forecast rules on the same test rows."""
    return naive.compare_rules(_get_test_rows(inputs.weekly(spark, data_dir)))


def walk_forward_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for each six-week walk-forward fold of the full history."""
    return naive.backtest(splits.split_into_folds(inputs.weekly(spark, data_dir)))


def baseline_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80 percent prediction interval for each test forecast."""
    return naive.compute_naive_intervals(
        splits.split_per_sku(inputs.weekly(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute error percentiles over all trainable rows, by promotion flag."""
    return sketches.estimate_error_quantiles(
        naive.score_naive(splits.get_trainable_rows(inputs.weekly(spark, data_dir)))
    )


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder points for each SKU in the test set."""
    lead_times_df = inputs.read_table(spark, data_dir, LEAD_TIMES)
    return compute_reorder_points(
        inputs.weekly(spark, data_dir), _score_test_set(spark, data_dir), lead_times_df
    )


def inventory_plan_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inventory plan from line items and return each SKU's forecast, interval and reorder points."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, LINE_ITEMS)
    return publish_inventory_plan(
        warehouse, inputs.read_table(spark, data_dir, LEAD_TIMES)
    )


def reorder_point_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each SKU's stockout frequency with one and two standard deviations of safety stock."""
    return backtest_reorder_points(
        inputs.weekly(spark, data_dir), inputs.read_table(spark, data_dir, LEAD_TIMES)
    )
