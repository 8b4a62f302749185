"""Approximate profiling with mergeable sketches, whose size is independent of a group's row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.sql_text import (
    aggregate_into_rows,
    array,
    named_columns,
    struct,
)
from shelfcast.functions.weeks import week_of
from shelfcast.schemas import NUMERIC_INPUTS

# The relative rank error of a quantile is at most 1 / accuracy.
QUARTILE_ACCURACY = 500
TAIL_ACCURACY = 5_000

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def _build_percentile_exprs(
    value_expr: str, percentiles: Sequence[int], accuracy: int
) -> dict[int, str]:
    """Build approximate percentile expressions that share one sketch. Each returns a value present in the data."""
    estimates_expr = f"percentile_approx({value_expr}, {array(percent / 100 for percent in percentiles)}, {accuracy})"
    return {
        percent: f"{estimates_expr}[{index}]"
        for index, percent in enumerate(percentiles)
    }


def _build_five_number_summary_exprs(value_expr: str, suffix: str) -> dict[str, str]:
    """Build expressions for the exact minimum and maximum and the approximate quartiles."""
    quartile_exprs = _build_percentile_exprs(
        value_expr, (25, 50, 75), QUARTILE_ACCURACY
    )
    return {
        f"min_{suffix}": f"min({value_expr})",
        **{f"p{percent}_{suffix}": expr for percent, expr in quartile_exprs.items()},
        f"max_{suffix}": f"max({value_expr})",
    }


def estimate_error_quantiles(
    scored_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate absolute error percentiles for promotion and non-promotion weeks."""
    percentile_structs = (
        struct(percentile_no=percent, n_rows="count(*)", abs_error=expr)
        for percent, expr in _build_percentile_exprs(
            "abs_error", percentiles, TAIL_ACCURACY
        ).items()
    )
    return aggregate_into_rows(scored_df, percentile_structs, "promo_flag_week")


def estimate_distinct_activity(line_items_df: DataFrame) -> DataFrame:
    """Count line items and estimate distinct SKUs and invoices per week, per month and overall, in one scan.

    Sketches are built once per (week, month) pair and then merged to each grain.
    """
    sketches_df = line_items_df.groupBy(
        *named_columns(
            week=week_of("invoice_date"), month="trunc(invoice_date, 'month')"
        )
    ).agg(
        *named_columns(
            n_lines="count(*)",
            first_day="min(invoice_date)",
            skus=f"hll_sketch_agg(xxhash64(sku_id), {DISTINCT_SKETCH_BITS})",
            invoices=f"hll_sketch_agg(xxhash64(invoice_num), {DISTINCT_SKETCH_BITS})",
        )
    )
    agg_cols = named_columns(
        period_start="coalesce(period, min(first_day))",
        n_lines="sum(n_lines)",
        approx_skus="hll_sketch_estimate(hll_union_agg(skus))",
        approx_invoices="hll_sketch_estimate(hll_union_agg(invoices))",
    )
    exploded_df = sketches_df.selectExpr(
        "*",
        "explode(map('week', week, 'month', month, 'all', NULL)) AS (grain, period)",
    )
    return exploded_df.groupBy("grain", "period").agg(*agg_cols).drop("period")


def estimate_price_quartiles(line_items_df: DataFrame) -> DataFrame:
    """Summarize each SKU's net price distribution, weighting all priced line items equally."""
    priced_df = line_items_df.filter("net_unit_price IS NOT NULL")
    return priced_df.groupBy("sku_id").agg(
        *named_columns(
            n_prices="count(*)",
            **_build_five_number_summary_exprs("net_unit_price", "price"),
        )
    )


def profile_features(
    dataset_df: DataFrame, features: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Summarize the distribution of each feature in each split. Only the aggregated rows are unpivoted."""
    profile_structs = (
        struct(
            feature=f"'{name}'",
            n_rows=f"count({name})",
            mean_value=f"avg({name})",
            **_build_five_number_summary_exprs(f"double({name})", "value"),
        )
        for name in features
    )
    return aggregate_into_rows(dataset_df, profile_structs, "split")
