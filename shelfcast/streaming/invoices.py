"""Streaming ingestion of invoice exports from a folder (``sources.exports.stream_exports``) or from archive rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.functions.parsing import DATE_FORMATS
from shelfcast.functions.sql_text import with_columns, named_columns
from shelfcast.functions.weeks import utc_date
from shelfcast.jobs.loading import load_files
from shelfcast.jobs.weekly import upsert_weekly
from shelfcast.operators.cleaning import IS_USABLE, parse_raw_lines
from shelfcast.operators.exports import ACCEPTED, unpack_exports, validate_exports
from shelfcast.operators.loading import LoadConfig, get_new_lines
from shelfcast.schemas import ARRIVAL_ORDER, LINE_VALUE_COLUMNS
from shelfcast.session import spooled
from shelfcast.sources.exports import read_listed_exports, split_long_exports
from shelfcast.sources.table import Table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import sink

_DAY_AND_STATUS = ("received_date", "status")
_FILE_COUNTS = "received_date date, status string, n_files long, detail_rows long, last_received_at timestamp"


def _get_arrivals_table(table: Table) -> Table:
    return Table(table.spark, sink.get_state_folder(table, "arrivals"))


def _filter_new_files(listing: DataFrame, arrivals_table: Table) -> DataFrame:
    return (
        listing.join(arrivals_table.read(), "source_file", "left_anti")
        if arrivals_table.has_files()
        else listing
    )


def _skip_if_no_new_files(step: sink.BatchHandler, table: Table) -> sink.BatchHandler:
    """Wrap ``step`` to skip listings with no new files, so that an idle folder creates no new table versions."""

    def wrapper(batch: DataFrame, number: int) -> None:
        arrivals_table = _get_arrivals_table(table)
        must_run = (
            "content" in batch.columns
            or number == 0
            or arrivals_table.has_reached(number)
        )
        if must_run or _filter_new_files(batch, arrivals_table).count():
            step(batch, number)

    return wrapper


def _read_batch_exports(
    batch: DataFrame, number: int, table: Table, stored_df: DataFrame | None = None
) -> DataFrame:
    """Read the export files in a micro-batch for ``table``, the same way a batch load does.

    For a folder listing, only file names not seen in earlier batches are read. They are recorded
    before reading, so a batch retried after a crash processes the same files.
    """
    if "content" in batch.columns:
        return split_long_exports(batch)
    arrivals_table = _get_arrivals_table(table)
    sink.append_batch(
        arrivals_table,
        with_columns(
            _filter_new_files(batch, arrivals_table), batch=f"bigint({number})"
        ),
        number,
    )
    return read_listed_exports(
        arrivals_table.read().filter(f"batch = {number}").drop("batch"), stored_df
    )


def rejected_files(lines: Table) -> Table:
    """Return the table where ``ingest_invoices`` records files it could not load into ``lines``."""
    return Table(lines.spark, f"{lines.folder}/rejected_files")


def ingest_invoices(
    files: DataFrame, lines: Table, every: str | None = None
) -> StreamingQuery:
    """Append invoice lines, deduplicating against the target table and keeping the earliest arrival of each."""

    def process_batch(batch: DataFrame, number: int) -> None:
        parsed_df = parse_raw_lines(
            unpack_exports(_read_batch_exports(batch, number, lines))
        )
        with spooled(
            parsed_df.select(*ARRIVAL_ORDER, "status", *LINE_VALUE_COLUMNS)
        ) as materialized_df:
            rejected_df = materialized_df.filter(f"status <> '{ACCEPTED}'").select(
                "source_file", "received_at", "status"
            )
            sink.append_batch(rejected_files(lines), rejected_df, number)
            new_lines_df = get_new_lines(
                materialized_df.filter(IS_USABLE).drop("status"),
                lines.read_if_filled(),
                ARRIVAL_ORDER,
            )
            lines.append(
                new_lines_df.select("source_file", "received_at", *LINE_VALUE_COLUMNS),
                number,
            )

    return sink.run_foreach_batch(
        files, lines, _skip_if_no_new_files(process_batch, lines), every
    )


def load_continuously(
    files: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> StreamingQuery:
    """Run the batch load and weekly upsert for each micro-batch. Retries leave line items and weekly rows unchanged.

    Deduplication keeps the earliest arrival, both within and across batches. After a reset the stream starts over.
    """
    config = LoadConfig(date_formats=date_formats, order=ARRIVAL_ORDER)
    line_items = warehouse.line_items

    def process_batch(batch: DataFrame, number: int) -> None:
        load_files(
            warehouse,
            _read_batch_exports(batch, number, line_items, line_items.read_if_filled()),
            config,
        )
        upsert_weekly(warehouse)

    return sink.start(
        files.writeStream.foreachBatch(
            _skip_if_no_new_files(process_batch, line_items)
        ),
        line_items,
        every,
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    agg_exprs = named_columns(
        n_files="sum(n_files)",
        detail_rows="sum(detail_rows)",
        last_received_at="max(last_received_at)",
    )
    return counts.groupBy(*_DAY_AND_STATUS).agg(*agg_exprs)


def monitor_files(
    files: DataFrame, counts: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain file counts by UTC arrival date and status."""
    counts.create(StructType.fromDDL(_FILE_COUNTS))

    def process_batch(batch: DataFrame, number: int) -> None:
        date_expr = f"{utc_date('received_at')} AS received_date"
        last_received_expr = "received_at AS last_received_at"
        validated_df = validate_exports(_read_batch_exports(batch, number, counts))
        file_counts_df = validated_df.selectExpr(
            date_expr, "status", "1L AS n_files", "detail_rows", last_received_expr
        )
        sink.upsert_totals(
            counts, file_counts_df, _DAY_AND_STATUS, _merge_counts, number
        )

    return sink.run_foreach_batch(
        files, counts, _skip_if_no_new_files(process_batch, counts), every
    )
