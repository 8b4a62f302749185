"""Incremental loading: select a delivery's new files and lines, and summarize the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shelfcast.functions.parsing import DATE_FORMATS
from shelfcast.functions.sql_text import with_columns, named_columns
from shelfcast.operators.cleaning import (
    AMOUNT_SOURCE_COLUMNS,
    IS_USABLE,
    parse_raw_lines,
    with_line_key,
)
from shelfcast.operators.exports import (
    ACCEPTED,
    EXPORT_SUFFIX,
    ITEM_LAYOUT,
    unpack_exports,
)
from shelfcast.operators.keys import (
    deduplicate_by_key,
    fits_broadcast,
    prefilter_by_keys,
)
from shelfcast.schemas import FILE_ORDER, LINE_KEY
from shelfcast.session import materialize

ALREADY_LOADED = "already_loaded"

# Size of the Bloom filter of already loaded file names, in 64-bit words.
BLOOM_WORDS = 2**20


@dataclass(frozen=True)
class LoadConfig:
    """Load settings: the export file suffix, accepted date formats and sort order for deduplication."""

    suffix: str = EXPORT_SUFFIX
    date_formats: Sequence[str] = DATE_FORMATS
    order: Sequence[str] = FILE_ORDER


DEFAULT_LOAD_CONFIG = LoadConfig()


def mark_known_files(files: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Add ``is_known`` if it is missing, flagging file names that have line items in ``existing``.

    File names are matched first to avoid shuffling file contents. If there are too many names to broadcast,
    a fixed-size Bloom filter is used instead, and only the files that may match are shuffled.
    """
    if "is_known" in files.columns:
        return files
    if existing is None:
        return with_columns(files, is_known="false")
    file_names = materialize(
        prefilter_by_keys(
            existing.select("source_file"), files.select("source_file")
        ).distinct()
    )
    known_files = with_columns(file_names, is_known="true")
    if fits_broadcast(file_names):
        return files.join(broadcast(known_files), "source_file", "left").fillna(
            {"is_known": False}
        )

    word_index = f"pmod(xxhash64(source_file), {BLOOM_WORDS})"
    bit_mask = "shiftleft(1L, pmod(hash(source_file), 64))"
    bloom_filter = file_names.groupBy(*named_columns(word=word_index)).agg(
        *named_columns(bits=f"bit_or({bit_mask})")
    )
    probed = with_columns(files, word=word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    maybe_known, new_files = (
        probed.filter(f"(nvl(bits, 0) & {bit_mask}) {op} 0").select(*files.columns)
        for op in ("<>", "=")
    )
    marked = maybe_known.join(known_files.hint("merge"), "source_file", "left").fillna(
        {"is_known": False}
    )
    return marked.unionByName(with_columns(new_files, is_known="false"))


def prepare_delivery(
    files: DataFrame,
    existing: DataFrame | None,
    config: LoadConfig = DEFAULT_LOAD_CONFIG,
) -> DataFrame:
    """Unpack the exports in ``files`` into staging rows with ``status``, ``usable`` and ``invoice_date``.

    A file whose name has line items in ``existing`` is skipped, even if its content has changed. It yields
    a single row with status ``already_loaded``, just as a rejected file yields one with its rejection reason.
    """
    marked = mark_known_files(
        files.filter(col("source_file").endswith(config.suffix)), existing
    )
    unpacked = unpack_exports(
        with_columns(marked, content="IF(is_known, '', content)"), config.suffix
    )
    parsed = parse_raw_lines(unpacked, config.date_formats)
    return with_columns(
        parsed,
        status=f"IF(is_known, '{ALREADY_LOADED}', status)",
        usable=IS_USABLE,
        **{
            raw_column: f"string({amount_column})"
            for amount_column, raw_column in AMOUNT_SOURCE_COLUMNS.items()
        },
    ).select(*config.order, "status", "usable", "invoice_date", *ITEM_LAYOUT)


def get_new_lines(
    lines: DataFrame, existing: DataFrame | None, order: Sequence[str]
) -> DataFrame:
    """Return the first line by ``order`` for each invoice and SKU not in ``existing``. Duplicates are not summed."""
    deduplicated = deduplicate_by_key(lines, LINE_KEY, order)
    if existing is None:
        return deduplicated
    existing_keys = prefilter_by_keys(
        existing.select(*LINE_KEY), lines.select("invoice_num").distinct()
    )
    # Force a sort-merge join: keys compress so well that Spark would underestimate a large table and broadcast it.
    return deduplicated.join(
        existing_keys.hint("merge"), list(LINE_KEY), "left_anti"
    ).select(*lines.columns)


def summarize_load(delivery: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return the outcome, failure reason, and inserted and skipped row counts per file of a prepared delivery."""
    candidate_counts = delivery.groupBy("source_file", "status").agg(
        *named_columns(candidate_rows="count_if(usable)")
    )
    inserted_counts = inserted.groupBy("source_file").agg(
        *named_columns(taken="count(*)")
    )
    has_failed = f"status NOT IN ('{ACCEPTED}', '{ALREADY_LOADED}')"
    return candidate_counts.join(inserted_counts, "source_file", "left").select(
        "source_file",
        *named_columns(
            outcome=f"CASE WHEN {has_failed} THEN 'failed' WHEN status = '{ACCEPTED}' THEN 'loaded' ELSE status END",
            reason=f"IF({has_failed}, status, NULL)",
            candidate_rows="candidate_rows",
            inserted_rows="nvl(taken, 0)",
            skipped_rows="candidate_rows - nvl(taken, 0)",
        ),
    )


def dry_run_load(files: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the summary that loading ``files`` into ``existing`` would produce, without changing any table."""
    keyed = with_line_key(prepare_delivery(files, existing))
    delivery = materialize(keyed.select(*FILE_ORDER, *LINE_KEY, "status", "usable"))
    candidates = delivery.filter("usable").select(*FILE_ORDER, *LINE_KEY)
    return summarize_load(delivery, get_new_lines(candidates, existing, FILE_ORDER))
