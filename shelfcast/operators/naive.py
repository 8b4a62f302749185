"""Naive forecasts that reuse a past value. They are the baselines that a trained model must outperform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.metrics import bias, round_for_comparison, mae, residual, rmse
from shelfcast.functions.sql_text import (
    aggregate_into_rows,
    with_columns,
    named_columns,
    struct,
)
from shelfcast.operators.features import FULL_SERIES_WINDOW
from shelfcast.operators.splits import TEST, TRAIN, filter_split
from shelfcast.schemas import HISTORY_FEATURES, TARGET

# The baseline uses the previous row's units, so it lags its target by two rows.
BASELINE_RULE = "lag_1"
NAIVE_RULES = ("units_week", *HISTORY_FEATURES)

BOUND_EXPRS = {
    "lower_bound": round_for_comparison("prediction + span[0]"),
    "upper_bound": round_for_comparison("prediction + span[1]"),
}


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add the absolute and squared errors that error reports need to rows with a target and a ``prediction``."""
    return with_columns(
        predictions,
        abs_error=f"abs({residual()})",
        squared_error=f"{residual()} * {residual()}",
    )


def score_naive(df: DataFrame, rule: str = BASELINE_RULE) -> DataFrame:
    """Score each row using the column named by ``rule`` as its prediction."""
    return with_errors(with_columns(df, prediction=rule))


def compute_holdout_errors(dataset: DataFrame, rule: str = BASELINE_RULE) -> DataFrame:
    """Return the training row count, test period and the rule's test error for each SKU in a split dataset."""
    test_only_exprs = {
        name: f"IF(split = '{TEST}', {name}, NULL)" for name in ("week_start", TARGET)
    }
    metrics = named_columns(
        n_train=f"count_if(split = '{TRAIN}')",
        first_test_week="min(week_start)",
        last_test_week="max(week_start)",
        mean_actual=f"avg({TARGET})",
        mae=mae(rule),
        rmse=rmse(rule),
    )
    return with_columns(dataset, **test_only_exprs).groupBy("sku_id").agg(*metrics)


def compare_rules(df: DataFrame, rules: Sequence[str] = NAIVE_RULES) -> DataFrame:
    """Compute each rule's error on the same rows in a single pass."""
    rule_metrics = (
        struct(
            rule_name=f"'{rule}'",
            n_rows="count(*)",
            mae=mae(rule),
            rmse=rmse(rule),
            bias=bias(rule),
        )
        for rule in rules
    )
    return aggregate_into_rows(df, rule_metrics).filter("n_rows > 0")


def backtest(folds: DataFrame, rule: str = BASELINE_RULE) -> DataFrame:
    """Compute the rule's error in each walk-forward fold. The unpartitioned window has only one row per fold."""
    return folds.groupBy("fold").agg(
        *named_columns(
            first_target_week="min(target_week)",
            last_target_week="max(target_week)",
            n_train="sum(count(*)) OVER (ORDER BY fold DESC) - count(*)",
            n_test="count(*)",
            mae=mae(rule),
            rmse=rmse(rule),
        )
    )


def with_error_quantiles(
    dataset: DataFrame, lower: float = 0.1, upper: float = 0.9
) -> DataFrame:
    """Add ``span`` for ``BOUND_EXPRS``: the lower and upper quantiles of each SKU's baseline training residuals."""
    residuals = f"IF(split = '{TRAIN}', {residual(BASELINE_RULE)}, NULL)"
    return with_columns(
        dataset,
        span=f"percentile({residuals}, array({lower}, {upper})) {FULL_SERIES_WINDOW}",
    )


def compute_naive_intervals(
    dataset: DataFrame, lower: float = 0.1, upper: float = 0.9
) -> DataFrame:
    """Compute a prediction interval for each test forecast from quantiles of its SKU's training residuals."""
    test_rows = filter_split(
        with_columns(
            score_naive(with_error_quantiles(dataset, lower, upper)), actual=TARGET
        ),
        TEST,
    )
    intervals = test_rows.select(
        "sku_id", "week_start", "actual", "prediction", *named_columns(**BOUND_EXPRS)
    )
    return with_columns(intervals, covered="actual BETWEEN lower_bound AND upper_bound")
