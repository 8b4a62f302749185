"""Queries for reading, loading and auditing invoice exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.parsing import DATE_FORMATS
from shelfcast.jobs.chains import full_refresh
from shelfcast.jobs.corrections import (
    reload_corrected_files,
    repair_table,
    replay_quarantine,
)
from shelfcast.jobs.loading import (
    load_exports,
    quarantine_lines,
    recover_staged_lines,
    stage_delivery,
)
from shelfcast.jobs.weekly import rebuild_weekly
from shelfcast.operators import audits
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.constraints import count_constraint_violations
from shelfcast.operators.exports import (
    ITEM_LAYOUT,
    get_item_lines,
    unpack_exports,
    validate_exports,
)
from shelfcast.operators.loading import prepare_delivery, dry_run_load
from shelfcast.plans import inputs
from shelfcast.schemas import (
    EXPORTS,
    FILE_ORDER,
    LINE_ITEMS,
    LINE_VALUE_COLUMNS,
    STAGING,
    UNCHECKED_LINE_ITEMS,
    UNCHECKED_WEEKLY,
    WEEK_KEY,
    WEEKLY,
)
from shelfcast.session import run_concurrently, spooled

LENIENT_DATE_FORMATS = (*DATE_FORMATS, "m/d/yy", "d/m/yyyy")


def invoice_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file and report the reason for any rejection."""
    return validate_exports(inputs.exports(spark, data_dir)).select(
        "source_file", "status", "detail_rows"
    )


def invoice_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line items from all accepted files as raw strings."""
    return get_item_lines(unpack_exports(inputs.exports(spark, data_dir))).select(
        *FILE_ORDER, *ITEM_LAYOUT
    )


def invoice_line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid line items with typed columns, the discount and the promotion flag."""
    return clean_lines(invoice_detail_extract(spark, data_dir)).select(
        *FILE_ORDER, *LINE_VALUE_COLUMNS
    )


def invoice_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid line items for correction and return them with their rejection reasons."""
    quarantined_df = quarantine_lines(
        inputs.create_scratch_warehouse(spark, data_dir),
        inputs.get_table_path(data_dir, EXPORTS),
    )
    return quarantined_df.select(
        *FILE_ORDER, "reason", "inv_num", "invoice_date_raw", "sku_id_raw", "qty_raw"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined lines, also accepting two-digit years and day-first dates, and return each outcome."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    exports_path = inputs.get_table_path(data_dir, EXPORTS)
    run_concurrently(
        spark,
        lambda: full_refresh(warehouse, exports_path),
        lambda: quarantine_lines(warehouse, exports_path),
    )
    return replay_quarantine(warehouse, LENIENT_DATE_FORMATS).drop("description")


def invoice_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines by invoice and SKU, each paired with the earlier line that deduplication keeps."""
    return audits.find_duplicate_lines(invoice_line_cleaning(spark, data_dir))


def invoice_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report the outcome for each CSV file."""
    return dry_run_load(
        inputs.exports(spark, data_dir), inputs.line_items(spark, data_dir)
    ).drop("reason")


def changed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections in redelivered files that are skipped because the file name was already loaded."""
    return audits.diff_redelivered_files(
        inputs.exports(spark, data_dir), inputs.line_items(spark, data_dir)
    )


def corrected_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload corrected files, replacing their stored lines, and return weekly demand before and after."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, LINE_ITEMS)
    rebuild_weekly(warehouse)
    before_df = warehouse.weekly.read().selectExpr(
        *WEEK_KEY, "units_week AS old_units_week"
    )
    reload_corrected_files(warehouse, inputs.get_table_path(data_dir, EXPORTS))
    return before_df.join(warehouse.weekly.read(), list(WEEK_KEY), "full")


def invoice_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports incrementally and return the line-item table."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, STAGING, LINE_ITEMS)
    load_exports(warehouse, inputs.get_table_path(data_dir, EXPORTS))
    return warehouse.line_items.read()


def invoice_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging, line-item and weekly tables from the exports alone and return the weekly table."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    full_refresh(warehouse, inputs.get_table_path(data_dir, EXPORTS))
    return warehouse.weekly.read()


def reset_and_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the stored tables, reload the exports and return the line-item table."""
    warehouse = inputs.create_scratch_warehouse(
        spark, data_dir, STAGING, LINE_ITEMS, WEEKLY
    )
    load_exports(warehouse.reset(), inputs.get_table_path(data_dir, EXPORTS))
    return warehouse.line_items.read()


def staging_replace_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staged rows of each newly loaded file and return the staging table."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, STAGING)
    with spooled(
        prepare_delivery(
            inputs.exports(spark, data_dir), inputs.line_items(spark, data_dir)
        )
    ) as delivery_df:
        stage_delivery(warehouse, delivery_df)
    return warehouse.staging.read()


def staging_recovery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing line items from staging and return the inserted rows."""
    return recover_staged_lines(
        inputs.create_scratch_warehouse(spark, data_dir, STAGING, LINE_ITEMS)
    )


def table_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that would violate each constraint of the line-item table."""
    return audits.count_staging_violations(inputs.staging(spark, data_dir))


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's staged rows with the line items; missing rows indicate an interrupted load."""
    return audits.reconcile_staging(
        inputs.staging(spark, data_dir), inputs.line_items(spark, data_dir)
    )


def stored_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each not-null and unique constraint in the staging, line-item and weekly tables."""
    specs = (STAGING, LINE_ITEMS, WEEKLY)
    violation_dfs = (
        count_constraint_violations(inputs.read_table(spark, data_dir, spec), spec)
        for spec in specs
    )
    return reduce(DataFrame.union, violation_dfs)


def stored_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair line-item and weekly tables written without validation and return the action taken for each row."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    line_actions_df, weekly_actions_df = run_concurrently(
        spark,
        lambda: repair_table(
            inputs.read_table(spark, data_dir, UNCHECKED_LINE_ITEMS),
            warehouse.line_items,
        ),
        lambda: repair_table(
            inputs.read_table(spark, data_dir, UNCHECKED_WEEKLY), warehouse.weekly
        ),
    )
    return line_actions_df.union(weekly_actions_df)


def sku_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of a canonical SKU ID, chosen by most lines with ties broken by code point order."""
    return audits.find_sku_variants(inputs.line_items(spark, data_dir))
