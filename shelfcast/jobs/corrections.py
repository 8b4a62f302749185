"""Data correction jobs: replay quarantined lines, reload redelivered files and repair unvalidated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.parsing import DATE_FORMATS
from shelfcast.functions.sql_text import with_columns, named_columns
from shelfcast.jobs.weekly import recompute_stale_weeks, upsert_weekly
from shelfcast.operators import audits
from shelfcast.operators.cleaning import IS_USABLE, get_rejected_lines, parse_raw_lines
from shelfcast.operators.constraints import (
    KEPT,
    count_constraint_violations,
    with_constraint_outcome,
)
from shelfcast.operators.keys import prefilter_by_keys
from shelfcast.operators.loading import get_new_lines
from shelfcast.operators.ordering import with_increasing_ids
from shelfcast.operators.weekly import to_line_totals
from shelfcast.schemas import FILE_ORDER, LINE_VALUE_COLUMNS, WEEK_KEY
from shelfcast.session import materialize
from shelfcast.sources.exports import read_exports
from shelfcast.sources.table import Table
from shelfcast.sources.warehouse import Warehouse


def replay_quarantine(
    warehouse: Warehouse, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Reparse quarantined lines with ``date_formats``, load those that become valid and update weekly demand.

    Returns every line with its values and its ``outcome``: ``recovered``, ``duplicate`` or ``unusable``. Valid
    lines are removed from the quarantine last, so an interrupted replay can be completed by rerunning it.
    """
    quarantined = warehouse.quarantine.read().drop("reason")
    line_items = warehouse.set_up().line_items
    parsed = materialize(
        parse_raw_lines(quarantined, date_formats).selectExpr(
            *FILE_ORDER, f"{IS_USABLE} AS usable", *LINE_VALUE_COLUMNS
        )
    )
    recovered = materialize(
        get_new_lines(parsed.filter("usable"), line_items.read_if_filled(), FILE_ORDER)
    )
    line_items.append(with_increasing_ids(recovered, FILE_ORDER, line_items.last_id()))
    upsert_weekly(warehouse)
    warehouse.quarantine.replace(get_rejected_lines(quarantined, date_formats))

    flagged = parsed.join(
        recovered.selectExpr(*FILE_ORDER, "true AS appended"), list(FILE_ORDER), "left"
    )
    outcome_expr = "CASE WHEN appended THEN 'recovered' WHEN usable THEN 'duplicate' ELSE 'unusable' END AS outcome"
    return flagged.selectExpr(
        *FILE_ORDER,
        outcome_expr,
        *(f"IF(usable, {name}, NULL) AS {name}" for name in LINE_VALUE_COLUMNS),
    )


def reload_corrected_files(
    warehouse: Warehouse, path: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Replace the line items of previously loaded files that have changed, and recompute the affected weeks.

    A line whose invoice and SKU are stored under another file is skipped. Returns the removed, inserted and skipped
    row counts per corrected file, which are also appended to the correction log. Weeks are marked stale before any
    line changes, so the next weekly update can complete an interrupted run.
    """
    line_items = warehouse.set_up().line_items
    existing = line_items.read()
    redelivered = audits.get_redelivered_lines(
        read_exports(warehouse.spark, path), existing, date_formats
    )
    changed_files = materialize(
        audits.diff_against_stored(redelivered, existing)
        .select("source_file")
        .distinct()
    )

    incoming = redelivered.filter(IS_USABLE).join(
        changed_files, "source_file", "left_semi"
    )
    removed = materialize(
        prefilter_by_keys(existing, changed_files).join(
            changed_files, "source_file", "left_semi"
        )
    )
    other_file_lines = prefilter_by_keys(
        existing, incoming.select("invoice_num").distinct()
    ).join(changed_files, "source_file", "left_anti")
    inserted = materialize(
        with_increasing_ids(
            get_new_lines(incoming, other_file_lines, FILE_ORDER),
            FILE_ORDER,
            line_items.last_id(),
        )
    )

    warehouse.stale_weeks.append(
        to_line_totals(removed)
        .union(to_line_totals(inserted))
        .select(*WEEK_KEY)
        .distinct()
    )
    line_items.replace_where(changed_files, inserted)
    recompute_stale_weeks(warehouse)

    count_deltas = (
        removed.selectExpr(
            "source_file",
            "1 AS removed_rows",
            "0 AS inserted_rows",
            "0 AS skipped_rows",
        )
        .union(inserted.selectExpr("source_file", "0", "1", "-1"))
        .union(incoming.selectExpr("source_file", "0", "0", "1"))
    )
    summary = count_deltas.groupBy("source_file").agg(
        *named_columns(**{name: f"sum({name})" for name in count_deltas.columns[1:]})
    )
    return warehouse.correction_log.append(
        with_columns(summary, corrected_at="current_timestamp()")
    )


def get_rejected_rows_table(table: Table) -> Table:
    """Return the table where ``repair_table`` stores the rows rejected from ``table``."""
    return Table(table.spark, f"{table.folder}/removed_rows")


def repair_table(unvalidated: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``table`` with the valid rows of ``unvalidated``, which must have a unique ``row_no``.

    Ids are reassigned. Rejected rows are saved first, with all their columns and their ``outcome`` as the reason.
    Returns ``outcome``, ``kept_row_no`` and ``new_id`` for each row, once the written table passes its constraint checks.
    """
    classified = materialize(with_constraint_outcome(unvalidated, table.spec))
    rejected = get_rejected_rows_table(table).append(
        classified.filter(f"outcome <> '{KEPT}'")
    )
    valid = with_columns(classified.filter(f"outcome = '{KEPT}'"), id="bigint(NULL)")
    if "id" in table.spec.columns:
        valid = materialize(with_increasing_ids(valid, ["row_no"], after=0))
    if (
        violations := count_constraint_violations(table.replace(valid), table.spec)
        .filter("violations > 0")
        .collect()
    ):
        raise RuntimeError(f"The repaired table still breaks its rules: {violations}")
    output_columns = (
        f"'{table.spec.name}' AS table_name",
        "row_no",
        "outcome",
        "kept_row_no",
    )
    return valid.selectExpr(*output_columns, "id AS new_id").union(
        rejected.selectExpr(*output_columns, "NULL")
    )
