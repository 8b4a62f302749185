"""Streaming aggregation of invoice lines into weekly demand. Late-arriving lines update past weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.loading import get_new_lines
from shelfcast.operators.weekly import (
    merge_totals,
    to_line_totals,
    aggregate_weekly_totals,
)
from shelfcast.schemas import LINE_VALUE_COLUMNS, WEEK_KEY, WEEKLY
from shelfcast.sources.table import Table
from shelfcast.streaming import sink


def _upsert_line_totals(weekly: Table, lines: DataFrame, batch_id: int) -> None:
    def merge_and_rebalance(totals_df: DataFrame) -> DataFrame:
        return merge_totals(totals_df).hint("rebalance", *WEEKLY.cluster_by)

    sink.upsert_totals(
        weekly, to_line_totals(lines), WEEK_KEY, merge_and_rebalance, batch_id
    )


def follow_line_items(
    lines: DataFrame, weekly: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain the weekly demand columns in ``weekly``, along with the exact totals they are derived from."""
    weekly.create(aggregate_weekly_totals(lines).schema)
    return sink.run_foreach_batch(
        lines,
        weekly,
        lambda batch_df, batch_id: _upsert_line_totals(weekly, batch_df, batch_id),
        every,
    )


def follow_staging(
    staged: DataFrame, weekly: Table, every: str | None = None
) -> StreamingQuery:
    """Like ``follow_line_items``, but for staging rows in id order. Only the first valid row per key is counted.

    Counted lines are first written to a state table, tagged with their batch id. That table is used to
    deduplicate across batches and lets a retried batch recover the lines it still has to aggregate.
    """
    weekly.create(aggregate_weekly_totals(clean_lines(staged)).schema)
    state_table = Table(weekly.spark, f"{weekly.folder}/counted_lines")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            clean_lines(batch_df)
            .selectExpr("id", *LINE_VALUE_COLUMNS, f"bigint({batch_id}) AS batch")
            .drop("description")
        )
        sink.append_batch(
            state_table,
            get_new_lines(lines_df, state_table.read_if_filled(), ["id"]),
            batch_id,
        )
        _upsert_line_totals(
            weekly, state_table.read().filter(f"batch = {batch_id}"), batch_id
        )

    return sink.run_foreach_batch(staged, weekly, process_batch, every)
