"""Queries that aggregate weekly demand, profile it and enrich it with external features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.chains import extend_history, weekly_run
from shelfcast.jobs.loading import load_exports
from shelfcast.jobs.weekly import rebuild_weekly, upsert_weekly
from shelfcast.operators import audits, external, patterns, sketches
from shelfcast.operators.splits import LONG_HISTORY_SPLIT_CONFIG
from shelfcast.operators.weekly import weekly_demand
from shelfcast.plans import inputs
from shelfcast.schemas import (
    COMPETITOR_PRICES,
    EXPORTS,
    HOLIDAYS,
    LINE_ITEMS,
    WEATHER,
    WEEK_KEY,
)
from shelfcast.session import repartition_by_row_count


def weekly_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the weekly table from all line items and return it."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, LINE_ITEMS)
    rebuild_weekly(warehouse)
    return warehouse.weekly.read()


def weekly_late_invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and late-arriving invoices into the weekly table and return it with each row's merge action."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, LINE_ITEMS)
    rebuild_weekly(warehouse)
    load_exports(warehouse, inputs.get_table_path(data_dir, EXPORTS))
    changes_df = upsert_weekly(warehouse)
    return (
        warehouse.weekly.read()
        .join(changes_df, list(WEEK_KEY), "left")
        .fillna({"merge_action": "unchanged"})
    )


def weekly_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline and return the published forecast table."""
    return weekly_run(
        inputs.create_scratch_warehouse(spark, data_dir, LINE_ITEMS),
        inputs.get_table_path(data_dir, EXPORTS),
    )


def weekly_history_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the archived weekly history with stored and new invoices, labeling rows with their train/test split."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, LINE_ITEMS)
    exports_path = inputs.get_table_path(data_dir, EXPORTS)
    history_df = extend_history(
        warehouse,
        exports_path,
        inputs.weekly(spark, data_dir),
        LONG_HISTORY_SPLIT_CONFIG,
    )
    n_rows, splits_df = history_df.count(), warehouse.datasets.read().select(
        *WEEK_KEY, "split"
    )
    history_df, splits_df = (
        repartition_by_row_count(df, n_rows, *WEEK_KEY)
        for df in (history_df, splits_df)
    )
    return history_df.join(splits_df, list(WEEK_KEY), "left")


def late_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving line items to show how far back weekly demand gets revised."""
    return audits.profile_lateness(inputs.line_items(spark, data_dir))


def missing_week_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each SKU's history, where a one-row lag spans more than one week."""
    return patterns.find_week_gaps(weekly_demand(inputs.line_items(spark, data_dir)))


def promo_uplift_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's uplift as the ratio of mean units in promotion weeks to regular weeks."""
    return patterns.compute_promotion_uplift(inputs.line_items(spark, data_dir))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKU and invoice counts per week, per month and overall."""
    return sketches.estimate_distinct_activity(inputs.line_items(spark, data_dir))


def approx_sku_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of each SKU's net prices."""
    return sketches.estimate_price_quartiles(inputs.line_items(spark, data_dir))


def sku_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize SKU history lengths to help choose ``min_weeks``."""
    return patterns.profile_history_lengths(inputs.weekly(spark, data_dir))


def intermittent_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU's demand pattern as smooth, erratic, intermittent, lumpy or none."""
    return patterns.classify_demand_patterns(inputs.weekly(spark, data_dir))


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each SKU's weekly demand rate with Croston's method, which suits sparse series."""
    return patterns.compute_croston_forecast(inputs.weekly(spark, data_dir))


def stable_demand_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant demand, where no model can outperform the naive forecast."""
    return patterns.find_constant_runs(inputs.weekly(spark, data_dir))


def seasonal_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonal indexes for each SKU."""
    return patterns.compute_seasonal_indexes(inputs.weekly(spark, data_dir))


def with_holidays_and_weather(df: DataFrame, data_dir: str) -> DataFrame:
    with_holidays_df = external.with_holidays(
        df, inputs.read_table(df.sparkSession, data_dir, HOLIDAYS)
    )
    return external.with_weather(
        with_holidays_df, inputs.read_table(df.sparkSession, data_dir, WEATHER)
    )


def with_competitor_prices(df: DataFrame, data_dir: str) -> DataFrame:
    return external.with_competitor_prices(
        df, inputs.read_table(df.sparkSession, data_dir, COMPETITOR_PRICES)
    )


def holiday_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly units per SKU with that week's holiday and weather features."""
    enriched_df = with_holidays_and_weather(inputs.weekly(spark, data_dir), data_dir)
    return enriched_df.select(
        "sku_id",
        "week_start",
        "units_week",
        *external.HOLIDAY_COLUMNS,
        *external.WEATHER_COLUMNS,
    )


def competitor_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's weekly price with the lowest competitor price as of the end of that week."""
    enriched_df = with_competitor_prices(inputs.weekly(spark, data_dir), data_dir)
    return enriched_df.select(
        "sku_id", "week_start", "n_competitors", "min_competitor_price", "price_ratio"
    )
