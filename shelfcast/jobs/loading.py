"""Jobs that load invoice exports into the staging and line items tables.

A load commits staging before line items, and skips a file only if it already has line items.
A load interrupted at any point can therefore be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.parsing import DATE_FORMATS
from shelfcast.functions.sql_text import with_columns, named_columns
from shelfcast.operators.cleaning import (
    clean_lines,
    get_rejected_lines,
    parse_staged_lines,
    with_line_key,
)
from shelfcast.operators.exports import (
    ACCEPTED,
    ITEM_LAYOUT,
    get_item_lines,
    get_first_row_per_file,
    unpack_exports,
)
from shelfcast.operators.loading import (
    DEFAULT_LOAD_CONFIG,
    LoadConfig,
    summarize_load,
    prepare_delivery,
    get_new_lines,
)
from shelfcast.operators.ordering import with_increasing_ids
from shelfcast.schemas import FILE_ORDER, LINE_ITEMS, LINE_VALUE_COLUMNS
from shelfcast.session import spooled, ensure_parallelism
from shelfcast.sources.exports import get_export_suffix, read_exports
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum number of rejected files logged per load. ``get_rejected_exports`` returns the full list.
LOGGED_FAILURES = 50


def load_exports(
    warehouse: Warehouse, path: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Load a single file with any name, or the ``*.csv`` files in a folder or archive. Raises if the path is missing."""
    files = read_exports(warehouse.spark, path, warehouse.line_items.read_if_filled())
    return load_files(
        warehouse,
        files,
        LoadConfig(get_export_suffix(warehouse.spark, path), date_formats),
    )


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    load_config: LoadConfig = DEFAULT_LOAD_CONFIG,
) -> DataFrame:
    """Stage new files and append the lines not already stored. Invalid files are rejected without failing the load.

    Returns the load summary, one row per file, which is also appended to the load log.
    """
    with spooled(
        prepare_delivery(
            files, warehouse.set_up().line_items.read_if_filled(), load_config
        )
    ) as delivery:
        return store_delivery(warehouse, delivery, load_config.order)


def store_delivery(
    warehouse: Warehouse, delivery: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Write a prepared and spooled delivery to staging, line items and the load log."""
    first_id, staged = stage_delivery(warehouse, delivery, order_by)
    raw_columns = (name for name in ITEM_LAYOUT if name != "brand_raw")
    candidates = with_line_key(
        staged.select("id", "source_file", "invoice_date", *raw_columns)
    ).drop("inv_num", "sku_id_raw")
    new_lines = get_new_lines(candidates, warehouse.line_items.read_if_filled(), ["id"])
    inserted = _append_lines(warehouse, parse_staged_lines(new_lines), first_id)
    load_summary = warehouse.load_log.append(
        with_columns(
            summarize_load(delivery, inserted), loaded_at="current_timestamp()"
        )
    )
    if log.isEnabledFor(logging.INFO):
        _log_load_summary(load_summary)
    return load_summary


def stage_delivery(
    warehouse: Warehouse, delivery: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> tuple[int, DataFrame]:
    """Replace the staging rows of each accepted file. Returns the first new id and the new rows with their dates."""
    last_id = warehouse.staging.last_id()
    accepted_files = (
        get_first_row_per_file(delivery)
        .filter(f"status = '{ACCEPTED}'")
        .select("source_file")
    )
    staging_rows = with_increasing_ids(delivery.filter("usable"), order_by, last_id)
    written = warehouse.staging.replace_where(
        accepted_files, staging_rows, carried=["invoice_date"]
    )
    return last_id + 1, written.filter(f"id > {last_id}")


def get_rejected_exports(warehouse: Warehouse) -> DataFrame:
    """Return every file whose latest load failed, with the load timestamp and failure reason."""
    latest_loads = (
        warehouse.load_log.read()
        .groupBy("source_file")
        .agg(*named_columns(load="max(struct(loaded_at, reason))"))
    )
    return latest_loads.select("source_file", "load.*").filter("reason IS NOT NULL")


def recover_staged_lines(warehouse: Warehouse) -> DataFrame:
    """Append valid staged lines whose key is missing from line items. Returns them with their ``staging_id``."""
    staged = clean_lines(
        ensure_parallelism(warehouse.set_up().staging.read(), "id")
    ).select(*LINE_ITEMS.columns)
    with spooled(
        get_new_lines(staged, warehouse.line_items.read_if_filled(), ["id"])
    ) as missing:
        return _append_lines(
            warehouse, missing, missing.selectExpr("min(id)").first()[0] or 0
        )


def quarantine_lines(
    warehouse: Warehouse, path: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Overwrite the quarantine table with the lines a load of ``path`` would reject, with all raw fields and a reason."""
    lines = get_item_lines(
        unpack_exports(
            read_exports(warehouse.spark, path),
            get_export_suffix(warehouse.spark, path),
        )
    )
    return warehouse.quarantine.replace(
        get_rejected_lines(lines.select(*FILE_ORDER, *ITEM_LAYOUT), date_formats)
    )


def _append_lines(
    warehouse: Warehouse, lines: DataFrame, first_staging_id: int
) -> DataFrame:
    """Append lines, offsetting their staging ids past the existing ids to preserve load order without a sort."""
    id_offset = warehouse.line_items.last_id() + 1 - first_staging_id
    written = warehouse.line_items.append(with_columns(lines, id=f"id + ({id_offset})"))
    return written.selectExpr(
        f"id - ({id_offset}) AS staging_id", "source_file", *LINE_VALUE_COLUMNS
    )


def _log_load_summary(load_summary: DataFrame) -> None:
    totals = named_columns(
        files="count(*)", inserted="sum(inserted_rows)", skipped="sum(skipped_rows)"
    )
    for outcome in load_summary.groupBy("outcome").agg(*totals).collect():
        log.info("%s: %d files, %d rows inserted, %d skipped", *outcome)
    for failure in (
        load_summary.filter("outcome = 'failed'")
        .orderBy("source_file")
        .take(LOGGED_FAILURES)
    ):
        log.info("Rejected %s: %s", failure.source_file, failure.reason)
