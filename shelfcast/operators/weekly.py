"""Aggregate invoice line items into weekly demand per SKU.

All aggregates are mergeable (sum, count, min, max) until the final step. This allows partial aggregation
before the shuffle, regardless of SKU skew, and exact incremental updates of stored totals from a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.sql_text import with_columns, named_columns
from shelfcast.functions.weeks import week_of
from shelfcast.schemas import AMOUNT_TOTAL_TYPE, WEEK_KEY, WEEKLY
from shelfcast.session import repartition_by_row_count


def to_line_totals(line_items_df: DataFrame) -> DataFrame:
    """Convert each line item into a partial weekly total covering only that line."""
    return line_items_df.select(
        *named_columns(
            week_start=week_of("invoice_date"),
            sku_id="sku_id",
            promo_flag_week="promo_flag",
            n_lines="1",
            units_total="units",
            n_prices="int(net_unit_price IS NOT NULL)",
            price_total="net_unit_price",
            discount_total="discount_pct",
            first_line_id="id",
            last_line_id="id",
        )
    )


def merge_totals(totals_df: DataFrame) -> DataFrame:
    """Merge partial totals per SKU and week, and derive the weekly columns. The result can be merged again."""
    return totals_df.groupBy(*WEEK_KEY).agg(
        *named_columns(
            units_week="double(sum(units_total))",
            avg_net_price="try_divide(double(sum(price_total)), sum(n_prices))",
            avg_discount_pct="sum(discount_total) / sum(n_lines)",
            promo_flag_week="max(promo_flag_week)",
            n_lines="sum(n_lines)",
            units_total=f"CAST(sum(units_total) AS {AMOUNT_TOTAL_TYPE.simpleString()})",
            n_prices="sum(n_prices)",
            price_total=f"CAST(sum(price_total) AS {AMOUNT_TOTAL_TYPE.simpleString()})",
            discount_total="sum(discount_total)",
            first_line_id="min(first_line_id)",
            last_line_id="max(last_line_id)",
        )
    )


def aggregate_weekly_totals(line_items_df: DataFrame) -> DataFrame:
    """Aggregate line items into the weekly columns, keeping the underlying totals and line ID range."""
    return merge_totals(to_line_totals(line_items_df))


def weekly_demand(line_items_df: DataFrame) -> DataFrame:
    """Return total units, unweighted mean price and discount, and a promotion flag per SKU-week with line items."""
    return aggregate_weekly_totals(line_items_df).select(*WEEKLY.columns)


def merge_histories(archived_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Merge both histories into one series per SKU, adding ``origin`` and ``units_year_ago`` (52 weeks earlier).

    Overlapping weeks are deduplicated to the archived row, since retained line items may cover only part of the week.
    """
    sources = {"archive": archived_df, "lines": recent_df}
    tagged_archived_df, tagged_recent_df = (
        df.selectExpr(*WEEKLY.columns, f"'{origin}' AS origin")
        for origin, df in sources.items()
    )
    combined_df = repartition_by_row_count(
        tagged_archived_df.union(tagged_recent_df),
        archived_df.count() + recent_df.count(),
        "sku_id",
    )
    window_spec = "PARTITION BY sku_id ORDER BY unix_date(week_start)"
    flagged_df = with_columns(
        combined_df,
        is_second=f"week_start <=> lag(week_start) OVER ({window_spec}, origin)",
    )
    year_ago_expr = f"max(units_week) OVER ({window_spec} RANGE BETWEEN 364 PRECEDING AND 364 PRECEDING)"
    return with_columns(
        flagged_df.filter("NOT is_second").drop("is_second"),
        units_year_ago=year_ago_expr,
    )
