"""Per-SKU demand profiling: history length, intermittency, variability, seasonality and promotion uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.metrics import round_for_comparison
from shelfcast.functions.sql_text import with_columns, named_columns
from shelfcast.functions.weeks import add_weeks, week_of, weeks_between
from shelfcast.operators.features import (
    SERIES_WINDOW,
    FOLLOWING_ROW_COUNT,
    NEXT_WEEK,
    PREVIOUS_WEEK,
    CUMULATIVE_WINDOW,
    FULL_SERIES_WINDOW,
)

# Thresholds from Syntetos, Boylan and Croston (2005) for the average demand interval (ADI) and the
# squared coefficient of variation (CV2) of demand sizes.
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49

# Number of calendar weeks from a group's first row to its last, inclusive.
SPAN_WEEKS = f"({weeks_between('min(week_start)', 'max(week_start)')} + 1)"


def profile_history_lengths(weekly_df: DataFrame) -> DataFrame:
    """Summarize the number of weeks per SKU in one row. ``percentile`` only buffers the few distinct lengths."""
    lengths_df = weekly_df.groupBy("sku_id").agg(*named_columns(n="count(*)"))
    quartile_exprs = {
        f"p{percent}_weeks": f"percentile(n, {percent / 100})"
        for percent in (25, 50, 75)
    }
    return lengths_df.agg(
        *named_columns(
            n_skus="count(*)", mean_weeks="avg(n)", std_weeks="stddev_samp(n)"
        ),
        *named_columns(min_weeks="min(n)", **quartile_exprs, max_weeks="max(n)"),
    )


def find_week_gaps(weekly_df: DataFrame) -> DataFrame:
    """Return each run of missing weeks in a SKU's history, with the units before and after the gap."""
    gap_cols = named_columns(
        gap_start=add_weeks(PREVIOUS_WEEK, 1),
        gap_end=add_weeks("week_start", -1),
        gap_weeks=f"{weeks_between(PREVIOUS_WEEK, 'week_start')} - 1",
        units_before=f"lag(units_week) {SERIES_WINDOW}",
        units_after="units_week",
    )
    return weekly_df.select("sku_id", *gap_cols).filter("gap_weeks > 0")


def classify_demand_patterns(weekly_df: DataFrame) -> DataFrame:
    """Classify each SKU by average demand interval (``adi``) and demand size variability (``cv2``)."""
    agg_cols = named_columns(
        span_weeks=SPAN_WEEKS,
        demand_weeks="int(count(demand))",
        zero_share=f"({SPAN_WEEKS} - count(demand)) / {SPAN_WEEKS}",
        adi=f"try_divide({SPAN_WEEKS}, count(demand))",
        cv2="try_divide(var_pop(demand), avg(demand) * avg(demand))",
    )
    has_high_cv2 = f"{round_for_comparison('cv2')} >= {CV2_THRESHOLD}"
    pattern_expr = f"""CASE
        WHEN demand_weeks = 0 THEN 'none'
        WHEN {round_for_comparison("adi")} >= {ADI_THRESHOLD} THEN IF({has_high_cv2}, 'lumpy', 'intermittent')
        ELSE IF({has_high_cv2}, 'erratic', 'smooth') END"""
    demand_df = with_columns(weekly_df, demand="IF(units_week > 0, units_week, NULL)")
    return with_columns(
        demand_df.groupBy("sku_id").agg(*agg_cols), pattern=pattern_expr
    )


def compute_croston_forecast(weekly_df: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Forecast weekly demand with Croston's method: smoothed demand size divided by smoothed demand interval.

    The recurrence is unrolled into a weighted sum of deviations from the initial value, so it runs
    as a regular aggregation and keeps a constant series exactly constant.
    """
    demand_df = with_columns(
        weekly_df.filter("units_week > 0"),
        first_size=f"first(units_week) {FULL_SERIES_WINDOW}",
        waited=f"coalesce({weeks_between(PREVIOUS_WEEK, 'week_start')}, 1)",
        share=f"{alpha} * pow(1 - {alpha}, {FOLLOWING_ROW_COUNT})",
    )
    smoothed_df = demand_df.groupBy("sku_id").agg(
        *named_columns(
            demand_weeks="int(count(*))",
            last_demand_week="max(week_start)",
            smoothed_size="max(first_size) + sum(share * (units_week - first_size))",
            smoothed_interval="1 + sum(share * (waited - 1))",
        )
    )
    return with_columns(
        smoothed_df, weekly_forecast="smoothed_size / smoothed_interval"
    )


def find_constant_runs(weekly_df: DataFrame, min_rows: int = 4) -> DataFrame:
    """Return each SKU's runs of at least ``min_rows`` consecutive rows with equal units."""
    flagged_df = with_columns(
        weekly_df,
        starts_run=f"units_week IS DISTINCT FROM lag(units_week) {SERIES_WINDOW}",
        is_last=f"{NEXT_WEEK} IS NULL",
    )
    agg_cols = named_columns(
        first_week="min(week_start)",
        last_week="max(week_start)",
        n_rows="count(*)",
        units_week="max(units_week)",
        promo_rows="count_if(promo_flag_week = 1)",
        is_current="max(is_last)",
    )
    runs_df = (
        with_columns(flagged_df, run=f"sum(int(starts_run)) {CUMULATIVE_WINDOW}")
        .groupBy("sku_id", "run")
        .agg(*agg_cols)
    )
    return runs_df.filter(f"n_rows >= {min_rows}").drop("run")


def compute_seasonal_indexes(weekly_df: DataFrame) -> DataFrame:
    """Divide each SKU's mean units per calendar month by its overall mean. Both means share one shuffle."""
    overall_mean_expr = "sum(sum(units_week)) OVER (PARTITION BY sku_id) / sum(count(*)) OVER (PARTITION BY sku_id)"
    agg_cols = named_columns(
        n_weeks="count(*)",
        n_years="count(DISTINCT year(week_start))",
        mean_units="avg(units_week)",
        overall=overall_mean_expr,
    )
    monthly_df = (
        weekly_df.repartition("sku_id")
        .groupBy("sku_id", *named_columns(month="month(week_start)"))
        .agg(*agg_cols)
    )
    return with_columns(
        monthly_df, seasonal_index="IF(overall > 0, mean_units / overall, NULL)"
    ).drop("overall")


def compute_promotion_uplift(line_items_df: DataFrame) -> DataFrame:
    """Compute each SKU's mean units in weeks with and without a promotional line item, and their ratio."""
    weekly_df = line_items_df.groupBy(
        "sku_id", *named_columns(week_start=week_of("invoice_date"))
    ).agg(
        *named_columns(
            units="sum(units)",
            promo_lines="count_if(promo_flag = 1)",
            promo_discounts="sum(discount_pct) FILTER (WHERE promo_flag = 1)",
        )
    )
    promo_mean, regular_mean = (
        f"try_divide(double(sum(units) FILTER (WHERE {condition})), count_if({condition}))"
        for condition in ("promo_lines > 0", "promo_lines = 0")
    )
    return weekly_df.groupBy("sku_id").agg(
        *named_columns(
            promo_weeks="count_if(promo_lines > 0)",
            regular_weeks="count_if(promo_lines = 0)",
            mean_promo_units=promo_mean,
            mean_regular_units=regular_mean,
            uplift=f"IF({regular_mean} > 0, {promo_mean} / {regular_mean}, NULL)",
            mean_promo_discount="try_divide(sum(promo_discounts), sum(promo_lines))",
        )
    )
