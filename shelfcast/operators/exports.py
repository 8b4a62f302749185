"""Parse raw invoice exports into item lines.

An export mixes record types, and its header describes a different record type than the item lines.
Each file is parsed against its own header, in the task that scans it, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions import csv_text
from shelfcast.functions.parsing import equals_trimmed, null_if_missing
from shelfcast.functions.sql_text import (
    with_columns,
    with_columns_no_pushdown,
    named_columns,
    struct,
)

EXPORT_SUFFIX = ".csv"
RECORD_TYPE_COLUMN = "RecType"
ITEM_RECORD_TYPE = "Detail"

# Source of each item field: a column name in the first header, or the zero-based index of an unnamed
# column. The header names describe the invoice record, so they do not match the item fields.
ITEM_LAYOUT = {
    "inv_num": "InvNum",
    "invoice_date_raw": 28,
    "sku_id_raw": "InvoiceDate",
    "brand_raw": "CustAddr1",
    "description_raw": "CustAddr2",
    "qty_raw": 29,
    "reg_unit_raw": "Trip",
    "net_unit_raw": "ZipCode",
}
OPTIONAL_COLUMNS = ("brand_raw",)

ACCEPTED = "accepted"

# Extra column on files that may be split into several chunks; see ``long_exports``.
LINE_OFFSET_COLUMN = "lines_before"


def validate_exports(files: DataFrame, suffix: str = EXPORT_SUFFIX) -> DataFrame:
    """Replace each file's ``content`` with its ``status`` and its number of ``detail_rows``.

    The status is the first match among ``ignored`` (different suffix), ``unreadable`` (null content),
    ``empty``, ``malformed``, ``no_detail``, ``missing_column`` and ``accepted``.
    """
    detail_rows = f"bigint(IF(status = '{ACCEPTED}', n_items, 0)) AS detail_rows"
    statuses = _parse_exports(files, suffix).selectExpr(
        *_get_file_columns(files), detail_rows
    )
    if LINE_OFFSET_COLUMN in files.columns:
        return statuses.groupBy(*_get_file_columns(files)).agg(
            *named_columns(detail_rows="sum(detail_rows)")
        )
    return statuses


def unpack_exports(files: DataFrame, suffix: str = EXPORT_SUFFIX) -> DataFrame:
    """Return one row per item line of each accepted file, and one row with a null ``line_no`` per other file.

    Rows include their file's columns and ``status``, so one pass yields both data and validation results.
    """
    items = _parse_exports(files, suffix).selectExpr(
        "*",
        f"posexplode_outer(IF(status = '{ACCEPTED}', items, NULL)) AS (index, item)",
    )
    extracted = with_columns_no_pushdown(
        with_columns(items, fields=csv_text.split_raw_fields("item")),
        **{
            name: csv_text.unquote(f"get(fields, layout.{name})")
            for name in ITEM_LAYOUT
        },
    )
    field_exprs = (f"{null_if_missing(name)} AS {name}" for name in ITEM_LAYOUT)
    line_no = f"int({LINE_OFFSET_COLUMN if LINE_OFFSET_COLUMN in files.columns else 0} + index + 1) AS line_no"
    return extracted.selectExpr(*_get_file_columns(files), line_no, *field_exprs)


def get_item_lines(unpacked: DataFrame) -> DataFrame:
    """Return the item lines from unpacked exports, with their fields still as raw strings."""
    return unpacked.filter("line_no IS NOT NULL").drop("status")


def get_first_row_per_file(unpacked: DataFrame) -> DataFrame:
    """Return each file's first row from unpacked exports, without grouping by file."""
    return unpacked.filter("coalesce(line_no, 1) = 1")


def _get_file_columns(files: DataFrame) -> list[str]:
    return [
        *(
            name
            for name in files.columns
            if name not in ("content", LINE_OFFSET_COLUMN)
        ),
        "status",
    ]


def _header_index_sql(name_or_index: str | int) -> str:
    """Build SQL for the zero-based index of the first column with this name, or of this unnamed column; else -1."""
    if isinstance(name_or_index, int):
        return f"IF(get(header, {name_or_index}) = '', {name_or_index}, -1)"
    return f"int(array_position(header, '{name_or_index}')) - 1"


def _is_item_sql(record: str) -> str:
    """Build a SQL predicate that matches item lines. A prefix check avoids splitting most records."""
    type_index = _header_index_sql(RECORD_TYPE_COLUMN)
    has_item_type = equals_trimmed(
        csv_text.field_at(record, type_index), ITEM_RECORD_TYPE
    )
    return f"""CASE
        WHEN startswith({record}, '{ITEM_RECORD_TYPE},') AND {type_index} = 0 THEN true
        WHEN contains({record}, '{ITEM_RECORD_TYPE}') THEN {has_item_type} END"""


def _parse_exports(files: DataFrame, suffix: str) -> DataFrame:
    """Add each file's ``status``, its field indexes as ``layout`` and its item records as ``items``."""
    is_export = f"endswith(source_file, '{suffix}')"
    with_records = with_columns(
        files,
        records=f"IF({is_export} AND is_valid_utf8(content), {csv_text.split_records('content')}, NULL)",
    )
    raw_header = csv_text.split_raw_fields("get(records, 0)")
    with_header = with_columns(
        with_records,
        header=f"transform({raw_header}, name -> {csv_text.unquote('name')})",
    )

    parsed = with_columns(
        with_header,
        is_cut_off=csv_text.has_unclosed_quote("try_element_at(records, -1)"),
        is_too_wide=f"exists(records, record -> {csv_text.has_extra_fields('record', 'array_size(header)')})",
        items=f"filter(records, record -> {_is_item_sql('record')})",
        layout=struct(
            **{name: _header_index_sql(source) for name, source in ITEM_LAYOUT.items()}
        ),
    )

    has_missing_column = " OR ".join(
        f"layout.{name} < 0" for name in ITEM_LAYOUT if name not in OPTIONAL_COLUMNS
    )
    status = f"""CASE
        WHEN NOT {is_export} THEN 'ignored'
        WHEN content IS NULL THEN 'unreadable'
        WHEN array_size(records) = 0 THEN 'empty'
        WHEN records IS NULL OR is_cut_off OR is_too_wide THEN 'malformed'
        WHEN array_size(items) = 0 THEN 'no_detail'
        WHEN {has_missing_column} THEN 'missing_column'
        ELSE '{ACCEPTED}' END"""
    return with_columns_no_pushdown(parsed, status=status, n_items="array_size(items)")
