"""Forecast error reports. Each report takes scored rows from any forecaster.

Some reports scan their input more than once, as documented, and should be given persisted or materialized data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, greatest, lit

from shelfcast.functions.metrics import (
    POOLED_ERRORS,
    bias,
    round_for_comparison,
    mae,
    rmse,
)
from shelfcast.functions.sql_text import (
    aggregate_into_rows,
    array,
    double,
    with_columns,
    named_columns,
    struct,
)
from shelfcast.operators.features import SERIES_WINDOW
from shelfcast.operators.naive import BASELINE_RULE
from shelfcast.operators.ordering import describe, rank_top_n
from shelfcast.schemas import PRICE_FEATURES, TARGET

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Right-closed discount buckets. Discounts are stored in percent; the edges written as fractions
# reproduce earlier reports, in which every discount above 1 percent fell outside all buckets.
DISCOUNT_LABELS = ("0%", "0-5%", "5-10%", "10-20%", "20%+")
DISCOUNT_EDGES = {
    "fraction": (-0.0001, 0.0, 0.05, 0.10, 0.20, 1.00),
    "percent": (-0.0001, 0.0, 5.0, 10.0, 20.0, 100.0),
}

# Aggregate expressions shared by the reports, keyed by output column name.
_METRICS = {
    "n_rows": "count(*)",
    "mae": mae(),
    "rmse": rmse(),
    "baseline_rmse": rmse(BASELINE_RULE),
    "bias": bias(),
    "mean_abs_error": mae(),
    "mean_actual": f"avg({TARGET})",
    "mean_prediction": "avg(prediction)",
    "total_actual": f"sum({TARGET})",
    "total_prediction": "sum(prediction)",
    "total_abs_error": "sum(abs_error)",
    "total_squared_error": "sum(squared_error)",
}


def _get_metric_columns(*names: str) -> list[Column]:
    return named_columns(**{name: _METRICS[name] for name in names})


def compute_overall_error(scored: DataFrame) -> DataFrame:
    return scored.agg(*_get_metric_columns("n_rows", "mae", "rmse"))


def sku_scorecard(scored: DataFrame) -> DataFrame:
    return scored.groupBy("sku_id").agg(
        *_get_metric_columns("n_rows", "mean_actual", "mean_prediction", "mae", "rmse")
    )


def worst_skus(scorecard: DataFrame, count: int) -> DataFrame:
    return rank_top_n(
        scorecard,
        [expr(round_for_comparison("mae")).desc(), "sku_id"],
        count,
        "error_rank",
    )


def best_skus(scorecard: DataFrame, count: int) -> DataFrame:
    return rank_top_n(
        scorecard, [expr(round_for_comparison("mae")), "sku_id"], count, "error_rank"
    )


def get_worst_and_best_skus(scorecard: DataFrame, count: int = 15) -> DataFrame:
    """Return the SKUs with the highest and lowest MAE, labelled by ``side``."""
    worst, best = (
        rank_skus(scorecard, count).select(
            lit(side).alias("side"), "error_rank", *scorecard.columns
        )
        for side, rank_skus in (("worst", worst_skus), ("best", best_skus))
    )
    return worst.union(best)


def evaluate_forecasts(scored: DataFrame, n_worst: int = 10) -> DataFrame:
    """Return the overall error as rank 0, plus the SKUs with the highest MAE. Scans ``scored`` twice."""
    ranked = worst_skus(sku_scorecard(scored), n_worst).select(
        "error_rank", "sku_id", "n_rows", "mae", "rmse"
    )
    return ranked.unionByName(
        compute_overall_error(scored).withColumn("error_rank", lit(0)),
        allowMissingColumns=True,
    )


def run_summary(scored: DataFrame) -> DataFrame:
    """Return one row with the overall error, the row and SKU counts, and the worst SKU."""
    per_sku = scored.groupBy("sku_id").agg(
        *_get_metric_columns("n_rows", "mae", "total_abs_error", "total_squared_error")
    )
    worst_sku = f"min(struct(-{round_for_comparison('mae')}, sku_id, mae))"
    return per_sku.agg(
        *named_columns(
            **POOLED_ERRORS, n_rows="nvl(sum(n_rows), 0)", n_skus="count(*)"
        ),
        *named_columns(
            worst_sku_id=f"{worst_sku}.sku_id", worst_sku_mae=f"{worst_sku}.mae"
        ),
    )


def largest_errors(scored: DataFrame, count: int = 20) -> DataFrame:
    output_columns = (
        "week_start",
        "sku_id",
        TARGET,
        "prediction",
        "abs_error",
        *PRICE_FEATURES,
    )
    order = [desc("abs_error"), "sku_id", "week_start"]
    return rank_top_n(
        scored.select(*output_columns), order, count, "error_rank"
    ).select("error_rank", *output_columns)


def worst_sku_rows(scored: DataFrame) -> DataFrame:
    """Return the rows of the SKU with the highest MAE. Scans ``scored`` twice."""
    worst_sku = worst_skus(sku_scorecard(scored), 1).select("sku_id")
    return scored.join(broadcast(worst_sku), "sku_id", "left_semi").select(
        "week_start",
        "sku_id",
        "units_week",
        "lag_1",
        TARGET,
        "prediction",
        "abs_error",
        *PRICE_FEATURES,
    )


def first_sku_rows(scored: DataFrame, count: int = 4) -> DataFrame:
    """Return actuals and predictions for the first SKUs in lexicographic order. Scans ``scored`` twice."""
    first_skus = scored.select("sku_id").distinct().orderBy("sku_id").limit(count)
    sku_rows = scored.join(broadcast(first_skus), "sku_id", "left_semi")
    return sku_rows.select("sku_id", "week_start", TARGET, "prediction")


def error_summary(scored: DataFrame) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of the absolute error. Scans ``scored`` twice."""
    summary = describe(scored, "abs_error", QUARTILES)
    return summary.toDF("n_rows", *(f"{name}_error" for name in summary.columns[1:]))


def error_value_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("abs_error").agg(*_get_metric_columns("n_rows"))


def error_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Count absolute errors in equal-width bins. Only the last includes its upper edge. Scans ``scored`` twice."""
    min_error, max_error = scored.agg(F.min("abs_error"), F.max("abs_error")).first()
    edges = pairwise(
        map(double, _compute_bin_edges(min_error or 0.0, max_error or 0.0, bins))
    )
    bin_counts = (
        struct(
            bin_no=bin_no,
            lower_edge=lower,
            upper_edge=upper,
            n_rows=f"count_if(abs_error >= {lower} AND abs_error {'<=' if bin_no == bins else '<'} {upper})",
        )
        for bin_no, (lower, upper) in enumerate(edges, start=1)
    )
    return aggregate_into_rows(scored, bin_counts).filter(lit(min_error is not None))


def _compute_bin_edges(low: float, high: float, bins: int) -> list[float]:
    """Compute equal-width bin edges, each rounded up to the nearest double so that comparisons are exact."""
    margin = Fraction(1, 2) if low == high else 0
    start = Fraction(low) - margin
    end = Fraction(high) + margin
    exact_edges = (start + (end - start) * step / bins for step in range(bins + 1))
    return [
        float(edge) if float(edge) >= edge else math.nextafter(float(edge), math.inf)
        for edge in exact_edges
    ]


def scatter_points(scored: DataFrame) -> DataFrame:
    """Return distinct (actual, prediction) pairs with their row counts and ``max_val``. Scans ``scored`` twice."""
    max_value = scored.agg(F.max(greatest(TARGET, "prediction"))).scalar()
    points = scored.groupBy(col(TARGET).alias("actual"), "prediction").agg(
        *_get_metric_columns("n_rows")
    )
    return points.withColumn("max_val", max_value)


def error_by_promotion(scored: DataFrame) -> DataFrame:
    metrics = _get_metric_columns(
        "n_rows", "mean_abs_error", "mean_actual", "mean_prediction"
    )
    return scored.groupBy("promo_flag_week").agg(*metrics)


def _discount_range_sql(low: float, high: float) -> str:
    return f"avg_discount_pct > {double(low)} AND avg_discount_pct <= {double(high)}"


def error_by_discount(
    scored: DataFrame, edge_sets: Mapping[str, Sequence[float]] = DISCOUNT_EDGES
) -> DataFrame:
    """Compute the error per discount bucket for each set of edges, including empty buckets."""
    buckets = []
    for edge_set, edges in edge_sets.items():
        for bucket_no, (label, (low, high)) in enumerate(
            zip(DISCOUNT_LABELS, pairwise(edges), strict=True), 1
        ):
            in_bucket = f"FILTER (WHERE {_discount_range_sql(low, high)})"
            buckets.append(
                struct(
                    edge_set=f"'{edge_set}'",
                    bucket_no=bucket_no,
                    discount_bucket=f"'{label}'",
                    **{
                        name: f"{_METRICS[name]} {in_bucket}"
                        for name in ("n_rows", "mean_abs_error", "mean_actual")
                    },
                )
            )
    return aggregate_into_rows(scored, buckets)


def error_by_week(scored: DataFrame) -> DataFrame:
    metrics = _get_metric_columns(
        "n_rows", "mean_abs_error", "total_actual", "total_prediction"
    )
    return scored.groupBy("week_start").agg(*metrics)


def compute_error_by_section(scored: DataFrame) -> DataFrame:
    """Compute forecast and baseline errors overall and per SKU, week, promotion flag and discount, in one pass.

    The overall row and the discount bucket rows are always returned, even when they have no data.
    """
    buckets = zip(DISCOUNT_LABELS, pairwise(DISCOUNT_EDGES["percent"]), strict=True)
    cases = (
        f"WHEN {_discount_range_sql(*edges)} THEN '{label}'" for label, edges in buckets
    )
    item_exprs = {
        "overall": "'all'",
        "sku": "sku_id",
        "week": "string(week_start)",
        "promo": "string(promo_flag_week)",
        "discount": f"CASE {' '.join(cases)} END",
    }
    required_groups = [
        ("overall", "all"),
        *(("discount", label) for label in DISCOUNT_LABELS),
    ]
    group_keys = array(
        struct(section=f"'{section}'", item=item)
        for section, item in item_exprs.items()
    )
    placeholder_keys = array(
        struct(section=f"'{section}'", item=f"'{item}'")
        for section, item in required_groups
    )
    metrics = _get_metric_columns(
        "mean_actual", "baseline_rmse", "mean_prediction", "mae", "rmse"
    )
    return (
        scored.selectExpr(TARGET, BASELINE_RULE, "prediction", f"inline({group_keys})")
        .filter("item IS NOT NULL")
        .unionByName(
            scored.sparkSession.sql(f"SELECT inline({placeholder_keys})"),
            allowMissingColumns=True,
        )
        .groupBy("section", "item")
        .agg(*named_columns(n_rows="count(prediction)"), *metrics)
    )


def with_adjacent_promo_flags(weekly: DataFrame) -> DataFrame:
    """Add the promotion flags of the previous row (the baseline's source) and the next row (the target)."""
    previous_flag, next_flag = (
        f"{window_fn}(promo_flag_week) {SERIES_WINDOW}" for window_fn in ("lag", "lead")
    )
    return with_columns(weekly, promo_before=previous_flag, promo_after=next_flag)


def compute_error_by_promotion_change(scored: DataFrame) -> DataFrame:
    """Compute the error and its share of the total for each pair of adjacent promotion flags (at most four)."""
    error_share = named_columns(
        error_share="try_divide(sum(abs_error), sum(sum(abs_error)) OVER ())"
    )
    return scored.groupBy("promo_before", "promo_after").agg(
        *_get_metric_columns("n_rows", "mae", "bias"), *error_share
    )


def compute_error_by_sku_class(
    scored: DataFrame, sku_classes: DataFrame, column: str
) -> DataFrame:
    """Compute the error per value of ``column`` in ``sku_classes``, which must have one row per SKU."""
    per_sku = scored.groupBy("sku_id").agg(
        *_get_metric_columns("n_rows", "total_abs_error", "total_squared_error"),
        *named_columns(
            volume=f"sum(abs({TARGET}))", hits=f"count_if(prediction = {TARGET})"
        ),
    )
    class_metrics = named_columns(
        n_skus="count(*)",
        n_rows="sum(n_rows)",
        **POOLED_ERRORS,
        wape="try_divide(sum(total_abs_error), sum(volume))",
        exact_share="sum(hits) / sum(n_rows)",
    )
    return (
        per_sku.join(sku_classes.select("sku_id", column), "sku_id")
        .groupBy(column)
        .agg(*class_metrics)
    )
