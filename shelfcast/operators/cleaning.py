"""Parse raw item lines from exports or staging into typed invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.parsing import DATE_FORMATS, parse_amount, parse_date
from shelfcast.functions.pricing import discount_pct, promo_flag
from shelfcast.functions.sql_text import with_columns, with_columns_no_pushdown
from shelfcast.schemas import AMOUNT_TYPE

# Maps each numeric column to the raw string column it is parsed from.
AMOUNT_SOURCE_COLUMNS = {
    "units": "qty_raw",
    "reg_unit_price": "reg_unit_raw",
    "net_unit_price": "net_unit_raw",
}

# Maps each required column to the rejection reason used when it is null, in the order
# they are checked. A missing price does not cause rejection.
REJECTION_REASONS = {
    "invoice_num": "no_invoice",
    "invoice_date": "bad_date",
    "sku_id": "no_sku",
    "units": "bad_units",
}

IS_USABLE = (
    "(" + " AND ".join(f"{name} IS NOT NULL" for name in REJECTION_REASONS) + ")"
)


def with_line_key(raw: DataFrame) -> DataFrame:
    """Add the key columns ``invoice_num`` and ``sku_id``, copied from the raw values without normalization."""
    return with_columns(raw, invoice_num="inv_num", sku_id="sku_id_raw")


def parse_raw_lines(
    raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add typed line-item columns alongside the raw ones. Unparseable values become null."""
    required_exprs = {
        "invoice_date": parse_date("invoice_date_raw", date_formats),
        "units": parse_amount("qty_raw"),
    }
    price_exprs = {
        "reg_unit_price": parse_amount("reg_unit_raw"),
        "net_unit_price": parse_amount("net_unit_raw"),
    }
    return _with_derived_columns(
        with_columns(
            with_columns_no_pushdown(with_line_key(raw), **required_exprs),
            **price_exprs,
        )
    )


def parse_staged_lines(staged: DataFrame) -> DataFrame:
    """Like ``parse_raw_lines``, for staged lines that already have a key, a parsed date and normalized amounts."""
    amount_exprs = {
        name: f"CAST({raw_col} AS {AMOUNT_TYPE.simpleString()})"
        for name, raw_col in AMOUNT_SOURCE_COLUMNS.items()
    }
    return _with_derived_columns(with_columns(staged, **amount_exprs))


def _with_derived_columns(parsed: DataFrame) -> DataFrame:
    discount = discount_pct("reg_unit_price", "net_unit_price")
    return with_columns(
        parsed,
        description="description_raw",
        discount_pct=discount,
        promo_flag=promo_flag(discount),
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Parse lines and drop invalid ones. Duplicates, returns and zero-unit lines are kept."""
    return parse_raw_lines(raw).filter(IS_USABLE)


def get_rejected_lines(
    raw: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the lines that ``clean_lines`` drops, each with its rejection ``reason``."""
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN '{reason}'"
        for name, reason in REJECTION_REASONS.items()
    )
    rejected = parse_raw_lines(raw, date_formats).filter(f"NOT {IS_USABLE}")
    return rejected.selectExpr(*raw.columns, f"CASE {when_clauses} END AS reason")
