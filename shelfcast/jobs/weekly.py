"""Jobs that keep the weekly demand aggregates in sync with the line items."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcast.functions.weeks import date_literal, week_of
from shelfcast.operators.keys import prefilter_by_keys
from shelfcast.operators.weekly import merge_totals, to_line_totals, weekly_demand
from shelfcast.schemas import WEEK_KEY, WEEKLY
from shelfcast.session import materialize
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RebuildResult(NamedTuple):
    rows_read: int
    rows_written: int


def rebuild_weekly(warehouse: Warehouse) -> RebuildResult:
    """Rebuild the entire weekly table. On failure, the existing table is left unchanged."""
    lines_df = warehouse.line_items.read()
    rows_read, max_id = lines_df.selectExpr("count(*)", "max(id)").first()
    result = RebuildResult(
        rows_read, warehouse.weekly.replace(weekly_demand(lines_df), max_id).count()
    )
    log.info(
        "Rebuilt the weekly table: %d line items read, %d weekly rows written", *result
    )
    return result


def refresh_weekly(warehouse: Warehouse) -> None:
    """Refresh the weekly table with an upsert, or with a full rebuild if it is empty."""
    if warehouse.set_up().weekly.has_files():
        upsert_weekly(warehouse)
    else:
        rebuild_weekly(warehouse)


def recompute_stale_weeks(warehouse: Warehouse) -> None:
    """Recompute the weekly rows listed in ``stale_weeks`` and delete those with no remaining line items."""
    if warehouse.stale_weeks.has_files():
        stale_df = warehouse.stale_weeks.read()
        week_range = stale_df.selectExpr("min(week_start)", "max(week_start)").first()
        lines_df = _filter_week_range(warehouse.line_items.read(), *week_range)
        totals_df = merge_totals(
            prefilter_by_keys(to_line_totals(lines_df), stale_df)
        ).join(stale_df, list(WEEK_KEY), "left_semi")
        warehouse.weekly.replace_where(stale_df, totals_df, warehouse.weekly.position())
        warehouse.stale_weeks.clear()


def _filter_week_range(
    lines_df: DataFrame, first_week: date | None, last_week: date | None
) -> DataFrame:
    return lines_df.filter(
        f"invoice_date BETWEEN {date_literal(first_week)} AND {date_literal(last_week)} + 6"
    )


def upsert_weekly(warehouse: Warehouse) -> DataFrame:
    """Upsert the weekly rows affected by line items added since the last update, including late-arriving ones.

    Affected rows are recomputed from all their line items to avoid averaging averages. Returns their
    keys with ``merge_action``: ``inserted`` if a row has only new line items, otherwise ``updated``.
    """
    recompute_stale_weeks(warehouse.set_up())
    watermark = warehouse.weekly.position()
    lines_df = warehouse.line_items.read()

    def is_new(id_col: str) -> str:
        return "true" if watermark is None else f"{id_col} > {watermark}"

    new_lines_df = lines_df.filter(is_new("id"))
    week_expr = week_of("invoice_date")
    max_id, first_week, last_week = new_lines_df.selectExpr(
        "max(id)", f"min({week_expr})", f"max({week_expr})"
    ).first()
    in_range_df = _filter_week_range(lines_df, first_week, last_week)
    totals_df = merge_totals(
        prefilter_by_keys(
            to_line_totals(in_range_df), to_line_totals(new_lines_df).select(*WEEK_KEY)
        )
    )
    action_expr = (
        f"IF({is_new('first_line_id')}, 'inserted', 'updated') AS merge_action"
    )
    changed_df = materialize(
        totals_df.filter(is_new("last_line_id")).selectExpr(
            *WEEKLY.columns, action_expr
        )
    )
    if max_id is not None:
        warehouse.weekly.replace_where(changed_df.select(*WEEK_KEY), changed_df, max_id)
    return changed_df.select(*WEEK_KEY, "merge_action")
