"""Compute inventory reorder points from demand and forecast error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.metrics import residual
from shelfcast.functions.sql_text import array, double, with_columns, named_columns
from shelfcast.functions.weeks import add_weeks, weeks_between
from shelfcast.operators.features import (
    SERIES_WINDOW,
    ROW_NO,
    CUMULATIVE_WINDOW,
    FULL_SERIES_WINDOW,
)
from shelfcast.operators.naive import BASELINE_RULE, BOUND_EXPRS, with_error_quantiles
from shelfcast.operators.patterns import SPAN_WEEKS
from shelfcast.operators.splits import DEFAULT_SPLIT_CONFIG, TEST, assign_splits
from shelfcast.session import repartition_by_row_count

SAFETY_FACTORS = (1, 2)
# Demand must exceed the reorder point by more than this to count as a stockout.
STOCKOUT_TOLERANCE = 1e-6


def _reorder_point_sql(safety_factor: int | str) -> str:
    return f"avg_weekly_demand * lead_time_weeks + {safety_factor} * error_std"


_REORDER_POINT_EXPRS = {
    f"reorder_point_{factor}sd": _reorder_point_sql(factor) for factor in SAFETY_FACTORS
}


def get_lead_times_as_of(lead_times: DataFrame, as_of_date: Column) -> DataFrame:
    """Return each SKU's latest positive lead time as of ``as_of_date``, using the longest to break ties."""
    effective = lead_times.filter("lead_time_days > 0").filter(
        col("valid_from") <= as_of_date
    )
    latest = "max(struct(valid_from, lead_time_days))"
    return effective.groupBy("sku_id").agg(
        *named_columns(lead_time_weeks=f"{latest}.lead_time_days / 7")
    )


def compute_reorder_points(
    weekly: DataFrame, scored: DataFrame, lead_times: DataFrame
) -> DataFrame:
    """Compute lead-time demand plus one and two standard deviations of forecast error for each scored SKU.

    Weeks without invoices count as zero demand. SKUs without a lead time are kept, with null reorder points.
    """
    demand = weekly.groupBy("sku_id").agg(
        *named_columns(avg_weekly_demand=f"sum(units_week) / {SPAN_WEEKS}")
    )
    errors = scored.groupBy("sku_id").agg(
        *named_columns(error_std=f"stddev_samp({residual()})")
    )
    current_lead_times = get_lead_times_as_of(
        lead_times, weekly.selectExpr("max(week_start)").scalar()
    )
    return with_columns(
        demand.join(errors, "sku_id").join(current_lead_times, "sku_id", "left"),
        **_REORDER_POINT_EXPRS,
    )


def build_inventory_plan(weekly: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Build each SKU's naive forecast for next week, 80% interval and reorder points (see ``compute_reorder_points``).

    ``status`` explains missing values: ``short_history`` rows have only the forecast, and ``no_lead_time``
    rows have no reorder points. All other rows are ``planned``. The series are shuffled once.
    """
    has_history = f"bool_or(split = '{TEST}')"
    aggregates = named_columns(
        forecast_week=add_weeks("max(week_start)", 1),
        prediction=f"max_by({BASELINE_RULE}, week_start)",
        span="first(span)",
        avg_weekly_demand=f"IF({has_history}, sum(units_week) / {SPAN_WEEKS}, NULL)",
        error_std=f"stddev_samp({residual(BASELINE_RULE)}) FILTER (WHERE split = '{TEST}')",
    )
    per_sku = (
        with_error_quantiles(assign_splits(weekly)).groupBy("sku_id").agg(*aggregates)
    )
    current_lead_times = get_lead_times_as_of(
        lead_times, weekly.selectExpr("max(week_start)").scalar()
    )
    plan = with_columns(
        per_sku.join(current_lead_times, "sku_id", "left"),
        lead_time_weeks="nvl2(error_std, lead_time_weeks, NULL)",
    )
    status = "nvl2(error_std, nvl2(lead_time_weeks, 'planned', 'no_lead_time'), 'short_history')"
    return plan.select(
        *(
            "sku_id",
            *named_columns(status=status),
            "forecast_week",
            "prediction",
            *named_columns(**BOUND_EXPRS),
        ),
        *(
            "avg_weekly_demand",
            "error_std",
            "lead_time_weeks",
            *named_columns(**_REORDER_POINT_EXPRS),
        ),
    )


def _with_effective_lead_time(weekly: DataFrame, lead_times: DataFrame) -> DataFrame:
    """As-of join lead times to weekly rows by unioning the two and forward-filling within each SKU."""
    grouped = lead_times.filter(
        "lead_time_days > 0 AND valid_from IS NOT NULL"
    ).groupBy("sku_id", "valid_from")
    changes = grouped.agg(*named_columns(days="max(lead_time_days)")).withColumnRenamed(
        "valid_from", "week_start"
    )
    combined = weekly.select("sku_id", "week_start", "units_week").unionByName(
        changes, allowMissingColumns=True
    )
    effective_days = (
        "last(days) IGNORE NULLS OVER (PARTITION BY sku_id ORDER BY week_start)"
    )
    return with_columns(
        repartition_by_row_count(combined, weekly.count(), "sku_id"),
        days=effective_days,
    ).filter("units_week IS NOT NULL")


def backtest_reorder_points(weekly: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Count how often lead-time demand exceeded the point-in-time reorder point, per SKU and safety factor.

    A week is evaluated if it has enough past errors and its lead time, starting the next Monday, ends within the
    SKU's history. Daily demand is one seventh of weekly demand. Only weeks covered by a lead time are generated.
    """
    n_errors = DEFAULT_SPLIT_CONFIG.test_weeks
    elapsed_weeks = weeks_between(f"min(week_start) {CUMULATIVE_WINDOW}", "week_start")
    history = with_columns(
        _with_effective_lead_time(weekly, lead_times),
        error=f"units_week - lag(units_week, 2) {SERIES_WINDOW}",
        avg_weekly_demand=f"sum(units_week) {CUMULATIVE_WINDOW} / ({elapsed_weeks} + 1)",
        is_checked=f"{ROW_NO} >= {n_errors + 2} AND days <= datediff(max(week_start) {FULL_SERIES_WINDOW}, week_start)",
    )
    error_window = (
        f"OVER (PARTITION BY sku_id ORDER BY week_start ROWS {n_errors - 1} PRECEDING)"
    )
    exploded = with_columns(
        with_columns(history, error_std=f"stddev_samp(error) {error_window}"),
        weeks_on="explode(sequence(0, IF(is_checked, int(ceil(days / 7)), 0)))",
    )
    # Look up each covered week's units from the SKU's original row for that week (weeks_on = 0).
    covered_week = add_weeks("week_start", "weeks_on")
    actual_units = f"max(IF(weeks_on = 0, units_week, NULL)) OVER (PARTITION BY sku_id, {covered_week})"
    lead_time_demand = (
        with_columns(
            exploded,
            units=f"nvl({actual_units}, 0) * least(days - 7 * (weeks_on - 1), 7) / 7",
        )
        .filter("weeks_on > 0")
        .groupBy(
            "sku_id",
            "week_start",
            "avg_weekly_demand",
            "error_std",
            *named_columns(lead_time_weeks="days / 7"),
        )
        .agg(*named_columns(demand="sum(units)"))
    )
    per_factor = with_columns(
        lead_time_demand, safety_factor=f"explode({array(SAFETY_FACTORS)})"
    )
    reorder_points = with_columns(per_factor, point=_reorder_point_sql("safety_factor"))
    is_stockout = f"demand - point > {double(STOCKOUT_TOLERANCE)}"
    return reorder_points.groupBy("sku_id", "safety_factor").agg(
        *named_columns(
            n_checks="count(*)",
            mean_reorder_point="avg(point)",
            mean_demand="avg(demand)",
        ),
        *named_columns(
            n_stockouts=f"count_if({is_stockout})",
            units_short=f"sum(IF({is_stockout}, demand - point, 0))",
        ),
    )
