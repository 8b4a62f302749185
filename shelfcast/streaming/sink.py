"""Exactly-once micro-batch writes to a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.session import spooled
from shelfcast.sources.table import Table

BatchHandler = Callable[[DataFrame, int], None]


def run_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    handler: BatchHandler,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch not yet committed to ``table``.

    The handler must write to ``table`` last, using the batch id as the position. Spark retries the last
    batch after a crash, and the position shows whether it was already committed. With a ``trigger_interval``
    such as ``"1 minute"`` the query keeps running; without one it stops after processing all available data.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_reached(batch_id):
            handler(batch_df, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(process_if_uncommitted),
        table,
        trigger_interval,
    )


def get_state_folder(table: Table, name: str) -> str:
    """Return the state folder for a stream writing to ``table``. The path changes whenever the table is cleared."""
    return (
        f"{table.folder}/{name}-{table.generation()}"
        if table.generation()
        else f"{table.folder}/{name}"
    )


def spool_for_lookup(df: DataFrame, table: Table) -> AbstractContextManager[DataFrame]:
    """Materialize ``df`` if ``table`` is large, since the key lookup then reads ``df`` several times."""
    return nullcontext(df) if table.is_small() else spooled(df)


def start(
    writer: DataStreamWriter, table: Table, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, storing its checkpoint in the table's folder so that the two stay together."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", get_state_folder(table, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


def upsert_totals(
    table: Table,
    totals_df: DataFrame,
    key_columns: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a micro-batch's totals into the stored totals, rewriting only the files with matching keys."""
    if not table.has_reached(batch_id):
        with spool_for_lookup(
            (
                totals_df
                if table.is_small()
                else merge_fn(totals_df).select(*totals_df.columns)
            ),
            table,
        ) as incoming_df:
            plan = table.touched_by(incoming_df.select(*key_columns))
            table.swap(
                plan,
                merge_fn(plan.rows.select(*incoming_df.columns).union(incoming_df)),
                batch_id,
            )


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    if not table.has_reached(batch_id):
        table.append(df, batch_id)
