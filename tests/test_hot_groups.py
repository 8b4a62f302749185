"""Joins that rely on adaptive query execution (AQE) for hot keys must have plans that let Spark split skewed partitions."""

from __future__ import annotations

import pytest

from shelfcast.functions.sql_text import with_columns
from shelfcast.operators import keys
from shelfcast.operators.audits import reconcile_staging, diff_redelivered_files
from shelfcast.operators.cleaning import parse_raw_lines
from shelfcast.operators.constraints import conform_to_spec
from shelfcast.schemas import STAGING
from shelfcast.sources import table as table_module
from tests.building import export, make_df, item

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Simulate large inputs: disable broadcasts, run multiple tasks per stage and lower the skew threshold to 8 KB."""
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")


def create_staging_df(spark, source_file_expr: str, invoice_expr: str):
    column_exprs = {
        "sku_id_raw": "'A'",
        "invoice_date_raw": "'2026-02-17'",
        "qty_raw": "id",
    }
    df = with_columns(
        spark.range(ROW_COUNT, numPartitions=8),
        source_file=source_file_expr,
        inv_num=invoice_expr,
        **column_exprs,
    )
    return conform_to_spec(df, STAGING)


def create_file_skewed_df(spark):
    return create_staging_df(
        spark, "IF(id % 3 = 0, 'hot.csv', id % 500 || '.csv')", "id"
    )


def run_and_explain(df, capsys) -> tuple[int, str]:
    count = len(df.collect())
    df.explain()
    return count, capsys.readouterr().out


def test_reconcile_staging_uses_skew_join_for_heavily_duplicated_line(spark, capsys):
    staging_df = create_staging_df(spark, "id || '.csv'", "IF(id % 3 = 0, 0, id)")
    count, plan = run_and_explain(
        reconcile_staging(staging_df, parse_raw_lines(create_file_skewed_df(spark))),
        capsys,
    )
    assert count == ROW_COUNT and "skew=true" in plan


def test_redelivery_diff_uses_skew_join_for_skewed_source_file(spark, capsys):
    file_contents = dict.fromkeys(["0.csv", "hot.csv"], export(item()))
    files_df = make_df(
        spark, "source_file string, content string", file_contents.items()
    )
    count, plan = run_and_explain(
        diff_redelivered_files(files_df, parse_raw_lines(create_file_skewed_df(spark))),
        capsys,
    )
    assert count == (ROW_COUNT // 3 + 1) + (40 + 1) and "skew=true" in plan


def test_replace_where_uses_skew_join_when_retained_rows_are_skewed(
    spark, warehouse, monkeypatch, capsys
):
    stored_df = warehouse.staging.append(create_file_skewed_df(spark))
    monkeypatch.setattr(warehouse.staging, "swap", lambda affected, df, *_: df)
    rewritten_df = warehouse.staging.replace_where(
        make_df(spark, "source_file string", [("0.csv",)]), stored_df.limit(1)
    )
    count, plan = run_and_explain(rewritten_df, capsys)
    assert count == ROW_COUNT - 40 + 1 and "skew=true" in plan


def test_affected_file_lookup_does_not_shuffle_hot_key_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "SMALL_TABLE_BYTES", 0)
    stored_df = warehouse.staging.append(create_file_skewed_df(spark))
    join_input_counts = []
    original_join = type(stored_df).join
    monkeypatch.setattr(
        type(stored_df),
        "join",
        lambda df, *args: join_input_counts.append(df.count())
        or original_join(df, *args),
    )
    affected = warehouse.staging.touched_by(
        make_df(spark, "source_file string", [("hot.csv",)])
    )
    assert join_input_counts == [len(affected.rows.inputFiles())] == [8]
