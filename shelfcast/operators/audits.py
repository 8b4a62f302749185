"""Data quality audits for loaded, dropped and partially loaded data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.parsing import DATE_FORMATS
from shelfcast.functions.sql_text import array, with_columns, named_columns
from shelfcast.functions.weeks import week_of
from shelfcast.operators.cleaning import IS_USABLE, parse_raw_lines
from shelfcast.operators.exports import (
    get_item_lines,
    get_first_row_per_file,
    unpack_exports,
)
from shelfcast.operators.keys import (
    deduplicate_by_key,
    find_duplicates,
    prefilter_by_keys,
)
from shelfcast.operators.loading import mark_known_files
from shelfcast.schemas import (
    AMOUNT_TOTAL_TYPE,
    FILE_ORDER,
    LINE_KEY,
    LINE_VALUE_COLUMNS,
)
from shelfcast.session import materialize

# Duplicate lines conflict if they differ in any of these columns.
COMPARED_COLUMNS = ("invoice_date", "units", "reg_unit_price", "net_unit_price")


def find_duplicate_lines(cleaned: DataFrame) -> DataFrame:
    """Return each line dropped by deduplication, with the earlier line that is kept and whether the two conflict."""
    lines = materialize(cleaned.select(*FILE_ORDER, *LINE_KEY, *COMPARED_COLUMNS))
    differs = " OR ".join(
        f"{name} IS DISTINCT FROM kept.{name}" for name in COMPARED_COLUMNS
    )
    audit_cols = named_columns(
        kept_file="kept.source_file",
        kept_line_no="kept.line_no",
        kept_units="kept.units",
        differs=differs,
    )
    return find_duplicates(lines, LINE_KEY, FILE_ORDER).select(
        *FILE_ORDER, *LINE_KEY, "units", *audit_cols
    )


def get_redelivered_lines(
    files: DataFrame, stored: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the parsed lines, including invalid ones, of accepted files whose name is already stored."""
    redelivered = mark_known_files(files, stored).filter("is_known")
    return materialize(
        parse_raw_lines(
            get_item_lines(unpack_exports(redelivered)), date_formats
        ).select(*FILE_ORDER, *LINE_VALUE_COLUMNS)
    )


def diff_redelivered_files(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the added, removed and changed lines of accepted files whose name is already stored."""
    return diff_against_stored(get_redelivered_lines(files, stored), stored)


def diff_against_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Diff the output of ``get_redelivered_lines`` against the stored lines of the same files."""
    key = ["source_file", *LINE_KEY]
    file_names = get_first_row_per_file(lines).select("source_file")
    old_lines = prefilter_by_keys(stored, file_names).join(
        file_names, "source_file", "left_semi"
    )
    new_lines = deduplicate_by_key(lines.filter(IS_USABLE), key, ["line_no"])
    values = f"struct({', '.join(COMPARED_COLUMNS)})"
    joined = old_lines.select(*key, *named_columns(old=values)).join(
        new_lines.select(*key, *named_columns(new=values)), key, "full"
    )
    return joined.filter("old IS DISTINCT FROM new").select(
        *key,
        *named_columns(
            difference="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END",
            stored_units="old.units",
            new_units="new.units",
            stored_net_price="old.net_unit_price",
            new_net_price="new.net_unit_price",
        ),
    )


def count_staging_violations(staging: DataFrame) -> DataFrame:
    """Return one row per line-item constraint, with the row count, file count and first id of its staged violations."""
    row_rules = {
        "invoice_num_required": "invoice_num IS NULL",
        "sku_id_required": "sku_id IS NULL",
        "invoice_date_required": "invoice_date IS NULL",
        "units_required": "units IS NULL",
        "reg_price_numeric": "reg_unit_raw IS NOT NULL AND reg_unit_price IS NULL",
        "net_price_numeric": "net_unit_raw IS NOT NULL AND net_unit_price IS NULL",
    }
    unique_rule = "invoice_sku_unique"
    key = ("inv_num", "sku_id_raw")

    violated_rules = array(
        f"IF({condition}, '{name}', NULL)" for name, condition in row_rules.items()
    )
    row_violations = parse_raw_lines(staging).selectExpr(
        f"explode({violated_rules}) AS rule_name", "source_file", "id"
    )
    duplicates = find_duplicates(
        staging.select("id", "source_file", *key).dropna(subset=key), key, ["id"]
    )
    rule_names = array(f"'{name}'" for name in (*row_rules, unique_rule))
    return (
        row_violations.filter("rule_name IS NOT NULL")
        .union(duplicates.selectExpr(f"'{unique_rule}'", "source_file", "id"))
        .union(staging.sparkSession.sql(f"SELECT explode({rule_names}), NULL, NULL"))
        .groupBy("rule_name")
        .agg(
            *named_columns(
                violations="count(id)",
                n_files="count(DISTINCT source_file)",
                first_id="min(id)",
            )
        )
    )


def reconcile_staging(staging: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each staged file's rows that are invalid, stored under that file, stored under another, or missing.

    Duplicates within a file are aggregated before the join. Invalid rows use their file name and a null
    SKU as the join key, which matches nothing and avoids skew on a single null key.
    """
    join_key = named_columns(
        invoice_num=f"IF({IS_USABLE}, invoice_num, source_file)",
        sku_id=f"IF({IS_USABLE}, sku_id, NULL)",
    )
    staged_counts = (
        parse_raw_lines(staging)
        .groupBy("source_file", *join_key)
        .agg(*named_columns(copies="count(*)", inserted_at="max(inserted_at)"))
    )
    staged_invoices = staging.selectExpr("inv_num AS invoice_num").distinct()
    stored_sources = prefilter_by_keys(
        stored.selectExpr(*LINE_KEY, "source_file AS home"), staged_invoices
    ).hint("merge")
    status_conditions = {
        "invalid_rows": "sku_id IS NULL",
        "stored_here_rows": "home = source_file",
        "stored_elsewhere_rows": "home <> source_file",
        "missing_rows": "sku_id IS NOT NULL AND home IS NULL",
    }
    count_exprs = {
        name: f"sum(IF({condition}, copies, 0))"
        for name, condition in status_conditions.items()
    }
    return (
        staged_counts.join(stored_sources, list(LINE_KEY), "left")
        .groupBy("source_file")
        .agg(
            *named_columns(
                staged_rows="sum(copies)",
                **count_exprs,
                last_inserted_at="max(inserted_at)",
            )
        )
    )


def find_sku_variants(lines: DataFrame) -> DataFrame:
    """Find SKU ids that differ from a canonical id only in case, surrounding spaces or leading zeros.

    The canonical id is the one with the most lines, with ties broken by code point order.
    Ids are matched exactly everywhere, so a variant forms its own series and takes demand from the
    canonical one. Lines are aggregated per id first, and ids are never compared pairwise.
    """
    sku_stats = lines.groupBy("sku_id").agg(
        *named_columns(
            stem="upper(trim(LEADING '0' FROM trim(sku_id)))",
            rarity="-count(*)",
            n_lines="count(*)",
            total_units=f"CAST(sum(units) AS {AMOUNT_TOTAL_TYPE.simpleString()})",
        )
    )
    canonical_cols = named_columns(main_sku_id="kept.sku_id", main_lines="kept.n_lines")
    return find_duplicates(
        materialize(sku_stats), ["stem"], ["rarity", "sku_id"]
    ).select("sku_id", "n_lines", "total_units", *canonical_cols)


def profile_lateness(lines: DataFrame) -> DataFrame:
    """Count lines by how many weeks they arrived behind the high-water mark, the latest week loaded at the time.

    A running maximum over all ids would require a global sort. The maximum can only increase at a week's
    first line, so each line is instead matched against a lookup with at most one entry per calendar week.
    """
    dated = with_columns(lines, monday=f"unix_date({week_of('invoice_date')})")
    first_lines = (
        dated.groupBy("monday")
        .agg(*named_columns(first_id="min(id)"))
        .select("first_id", "monday")
    )
    steps: list[tuple[int, int]] = []
    for first_id, week_start in sorted(first_lines.collect()):
        if not steps or week_start > steps[-1][1]:
            steps.append((first_id, week_start))
    high_water_mark = _build_step_lookup_sql("id", steps) if steps else "monday"
    return dated.groupBy(
        *named_columns(weeks_late=f"int(({high_water_mark} - monday) DIV 7)")
    ).agg(
        *named_columns(
            n_lines="count(*)",
            n_invoices="count(DISTINCT invoice_num)",
            n_sku_weeks="count(DISTINCT sku_id, monday)",
            total_units=f"CAST(sum(units) AS {AMOUNT_TOTAL_TYPE.simpleString()})",
        )
    )


def _build_step_lookup_sql(column: str, steps: Sequence[tuple[int, int]]) -> str:
    """Build a SQL binary search for the value of the last ``(start, value)`` step with ``start <= column``."""
    if len(steps) == 1:
        return str(steps[0][1])
    lower = steps[: len(steps) // 2]
    upper = steps[len(steps) // 2 :]
    return f"IF({column} < {upper[0][0]}, {_build_step_lookup_sql(column, lower)}, {_build_step_lookup_sql(column, upper)})"
