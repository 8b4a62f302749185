"""Tests that each predefined query matches its DuckDB reference SQL, where one exists."""

from __future__ import annotations

import pytest

from shelfcast.jobs.corrections import get_rejected_rows_table, repair_table
from shelfcast.operators.audits import find_sku_variants
from shelfcast.plans import (
    baseline,
    baseline_sql,
    datasets,
    datasets_sql,
    demand,
    demand_sql,
    inputs,
    invoices,
    invoices_sql,
    streams,
    streams_sql,
)
from shelfcast.schemas import LINE_ITEMS, UNCHECKED_WEEKLY, WEEKLY
from shelfcast.session import map_concurrently
from tests.building import make_df, make_line_item, collect_tuples
from tests.comparing import assert_same_rows, run_sql

MODULES = {
    invoices: invoices_sql,
    demand: demand_sql,
    datasets: datasets_sql,
    baseline: baseline_sql,
    streams: streams_sql,
}
REFERENCE_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.fixture
def on_all_tables(spark, small_dir, odd_dir, empty_dir):
    """Return a function that runs a check concurrently on the sample, edge-case and empty tables."""
    return lambda check: map_concurrently(spark, check, [small_dir, odd_dir, empty_dir])


@pytest.mark.parametrize(("query", "statement"), REFERENCE_SQL_CASES)
def test_query_matches_reference_sql(spark, on_all_tables, query, statement):
    on_all_tables(
        lambda data_dir: assert_matches_reference_sql(
            query(spark, data_dir), data_dir, statement
        )
    )


def assert_matches_reference_sql(
    df, data_dir: str, statement: str, ordered: bool = False
) -> None:
    try:
        assert_same_rows(df, run_sql(data_dir, statement), ordered)
    except AssertionError as exc:
        raise AssertionError(f"The results differ on {data_dir}") from exc


def split_by_id(df, previous_df):
    """Split ``df`` into existing and new rows at the max id of ``previous_df``. New rows are sorted by id, with id dropped."""
    assert df.count() == df.select("id").distinct().count()
    max_id = previous_df.selectExpr("nvl(max(id), 0)").first()[0]
    return df.filter(f"id <= {max_id}"), df.filter(f"id > {max_id}").orderBy("id").drop(
        "id"
    )


def test_incremental_load_keeps_stored_lines_and_appends_in_load_order(
    spark, on_all_tables
):
    def check(data_dir: str) -> None:
        stored_df = inputs.line_items(spark, data_dir)
        existing_df, new_df = split_by_id(
            invoices.invoice_incremental_load(spark, data_dir), stored_df
        )
        assert_same_rows(existing_df, stored_df)
        assert_matches_reference_sql(
            new_df, data_dir, invoices_sql.LINES_APPENDED_BY_LOAD, ordered=True
        )

    on_all_tables(check)


def test_reingest_discards_stored_lines_and_resets_ids(spark, odd_dir):
    reingested_df = invoices.reset_and_reingest(spark, odd_dir)
    _, new_df = split_by_id(reingested_df, reingested_df.limit(0))
    assert reingested_df.selectExpr("min(id)").first()[0] == 1
    assert_matches_reference_sql(
        new_df, odd_dir, invoices_sql.LINES_AFTER_RESET, ordered=True
    )


def test_staging_rows_are_replaced_by_source_file(spark, on_all_tables):
    def check(data_dir: str) -> None:
        existing_df, new_df = split_by_id(
            invoices.staging_replace_by_file(spark, data_dir),
            inputs.staging(spark, data_dir),
        )
        assert_matches_reference_sql(
            existing_df, data_dir, invoices_sql.STAGING_ROWS_KEPT_BY_LOAD
        )
        assert_matches_reference_sql(
            new_df.drop("inserted_at"),
            data_dir,
            invoices_sql.STAGING_ROWS_ADDED_BY_LOAD,
            ordered=True,
        )
        assert new_df.filter(
            "inserted_at IS NULL OR inserted_at < now() - INTERVAL 1 HOUR"
        ).isEmpty()

    on_all_tables(check)


def test_repair_classifies_every_row_and_assigns_increasing_ids_to_kept_lines(
    spark, on_all_tables
):
    def check(data_dir: str) -> None:
        outcomes_df = invoices.stored_table_repair(spark, data_dir)
        assert_matches_reference_sql(
            outcomes_df.drop("new_id"), data_dir, invoices_sql.REPAIR_OUTCOMES
        )
        assert outcomes_df.filter(
            "isnotnull(new_id) <> (table_name = 'line_items' AND outcome = 'kept')"
        ).isEmpty()
        ids = [
            new_id
            for _, new_id in collect_tuples(outcomes_df.dropna(), "row_no", "new_id")
        ]
        assert ids == sorted(set(ids)) and ids[:1] in ([], [1])

    on_all_tables(check)


def test_repair_writes_every_row_to_target_or_rejected_table(spark, odd_dir, warehouse):
    unvalidated_df = inputs.read_table(spark, odd_dir, UNCHECKED_WEEKLY)
    repair_table(unvalidated_df, warehouse.weekly)
    rejected_df = (
        get_rejected_rows_table(warehouse.weekly).read().select(*WEEKLY.columns)
    )
    assert collect_tuples(warehouse.weekly.read().union(rejected_df)) == collect_tuples(
        unvalidated_df, *WEEKLY.columns
    )


def test_sku_variant_frequency_ties_are_broken_by_code_point_order(spark):
    skus = ["ab", "AB", "7", "7", "07"]
    lines_df = make_df(
        spark,
        LINE_ITEMS.schema,
        [make_line_item(line_id, sku) for line_id, sku in enumerate(skus)],
    )
    assert collect_tuples(find_sku_variants(lines_df), "sku_id", "main_sku_id") == [
        ("07", "7"),
        ("ab", "AB"),
    ]
