"""Feature engineering for each SKU's weekly time series.

A SKU has at most one row per week, so window partitions are bounded regardless of skew: a SKU with
a third of all invoice lines still has only 53 rows a year. All windows share one shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.sql_text import with_columns, named_columns
from shelfcast.functions.weeks import add_weeks, weeks_between
from shelfcast.schemas import NUMERIC_INPUTS, TARGET
from shelfcast.session import repartition_by_row_count

LAGS = (1, 2, 4)
ROLLING_WINDOWS = (4, 8)
LOOKBACK_ROWS = max(*LAGS, *ROLLING_WINDOWS)

_SERIES_SPEC = "PARTITION BY sku_id ORDER BY week_start"
SERIES_WINDOW = f"OVER ({_SERIES_SPEC})"
CUMULATIVE_WINDOW = f"OVER ({_SERIES_SPEC} ROWS UNBOUNDED PRECEDING)"
FULL_SERIES_WINDOW = (
    f"OVER ({_SERIES_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)

ROW_NO = f"row_number() {SERIES_WINDOW}"
FOLLOWING_ROW_COUNT = f"(count(*) {FULL_SERIES_WINDOW} - {ROW_NO})"
NEXT_UNITS = f"lead(units_week) {SERIES_WINDOW}"
NEXT_WEEK = f"lead(week_start) {SERIES_WINDOW}"
PREVIOUS_WEEK = f"lag(week_start) {SERIES_WINDOW}"


def build_history_feature_exprs(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = ROLLING_WINDOWS
) -> dict[str, str]:
    """Build lag and rolling mean expressions, null if history is too short. Offsets count rows, not weeks."""
    features = {f"lag_{lag}": f"lag(units_week, {lag}) {SERIES_WINDOW}" for lag in lags}
    for window_size in windows:
        rolling_sum = f"sum(units_week) OVER ({_SERIES_SPEC} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
        features[f"roll_mean_{window_size}"] = (
            f"IF({ROW_NO} > {window_size}, {rolling_sum} / {window_size}, NULL)"
        )
    return features


def build_input_feature_exprs() -> dict[str, str]:
    """Build the model inputs needed in addition to the weekly columns. None of them uses future data."""
    return {
        **build_history_feature_exprs(),
        "month": "month(week_start)",
        "weekofyear": "weekofyear(week_start)",
    }


def with_features(weekly: DataFrame, **extra_exprs: str) -> DataFrame:
    """Add the model inputs, the target (the next row's units) and any ``extra_exprs``.

    ``weekly`` is counted first to size the shuffle, so it should be persisted.
    """
    partitioned = repartition_by_row_count(weekly, weekly.count(), "sku_id")
    return with_columns(
        partitioned,
        **build_input_feature_exprs(),
        **{TARGET: NEXT_UNITS},
        **extra_exprs,
    )


def build_features_with_min_history(weekly: DataFrame, min_weeks: int) -> DataFrame:
    """Build inputs and target for SKUs with at least ``min_weeks`` rows. Incomplete rows are kept."""
    features = with_features(weekly, weekly_rows=f"count(*) {FULL_SERIES_WINDOW}")
    return features.filter(f"weekly_rows >= {min_weeks}").drop("weekly_rows")


def latest_features(weekly: DataFrame) -> DataFrame:
    """Return each SKU's latest row with its model inputs, ``history_weeks`` and ``forecast_week``."""
    features = with_features(
        weekly,
        history_weeks=f"bigint({ROW_NO})",
        forecast_week=add_weeks("week_start", 1),
    )
    return features.filter(f"{TARGET} IS NULL").drop(TARGET)


def filter_scorable_rows(features: DataFrame) -> DataFrame:
    """Keep the rows that have every model input."""
    return features.dropna(subset=NUMERIC_INPUTS)


def build_gap_filled_features(weekly: DataFrame) -> DataFrame:
    """Build history features and target over calendar weeks, filling the gaps in each SKU's series.

    Filled weeks have zero demand, no promotion and a forward-filled price.
    """
    with_gaps = with_columns(
        weekly,
        last_net_price=f"last(avg_net_price) IGNORE NULLS {CUMULATIVE_WINDOW}",
        missing_after=f"coalesce({weeks_between('week_start', NEXT_WEEK)} - 1, 0)",
    )
    filled = with_columns(
        with_gaps, weeks_on="explode(sequence(0, missing_after))"
    ).select(
        "sku_id",
        *named_columns(
            week_start=add_weeks("week_start", "weeks_on"),
            observed="weeks_on = 0",
            units_week="IF(weeks_on = 0, units_week, 0)",
            promo_flag_week="IF(weeks_on = 0, promo_flag_week, 0)",
        ),
        "last_net_price",
    )
    return with_columns(filled, **build_history_feature_exprs(), **{TARGET: NEXT_UNITS})
