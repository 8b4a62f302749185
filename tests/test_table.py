from __future__ import annotations

import shutil

import pytest
from pyspark.errors import PySparkException

from shelfcast.operators.constraints import count_constraint_violations
from shelfcast.schemas import LINE_ITEMS, STAGING, WEEK_KEY, WEEKLY
from shelfcast.sources import table as table_module
from shelfcast.sources.table import Table
from tests.building import (
    make_df,
    make_line_item,
    make_weekly_rows,
    collect_tuples,
    week_date,
)


@pytest.fixture
def weekly(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "odd [name] é%20", WEEKLY).create()


def test_new_table_is_empty_with_declared_schema(weekly):
    assert weekly.read().isEmpty()
    assert weekly.read().schema == WEEKLY.schema.toNullable()


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_append_replace_and_clear(spark, weekly):
    first_batch = make_weekly_rows("A", [1, 2])
    second_batch = make_weekly_rows("B", [3])
    weekly.append(make_df(spark, WEEKLY.schema, first_batch))
    assert (
        collect_tuples(
            weekly.append(make_df(spark, WEEKLY.schema, second_batch), position=7)
        )
        == second_batch
    )
    snapshot_df = weekly.read()
    assert (weekly.position(), weekly.has_reached(7), weekly.has_reached(8)) == (
        7,
        True,
        False,
    )

    weekly.replace(make_df(spark, WEEKLY.schema, second_batch))
    assert collect_tuples(weekly.read()) == second_batch

    weekly.clear()
    assert weekly.read().isEmpty() and weekly.read().columns == WEEKLY.columns
    assert collect_tuples(snapshot_df) == sorted(first_batch + second_batch)


def test_failed_write_preserves_existing_rows(spark, weekly):
    rows = make_weekly_rows("A", [1])
    weekly.replace(make_df(spark, WEEKLY.schema, rows))
    with pytest.raises(PySparkException, match="sku_weekly.sku_id must not be null"):
        weekly.replace(
            make_df(spark, WEEKLY.schema, make_weekly_rows(None, [1])).repartition(2)
        )
    assert collect_tuples(weekly.read()) == rows


def test_missing_columns_use_defaults(spark, tmp_path):
    partial_df = make_df(
        spark, LINE_ITEMS.schema, [make_line_item(1, discount=50)]
    ).drop("discount_pct", "promo_flag", "description")
    written_df = Table(spark, tmp_path, LINE_ITEMS).append(partial_df)
    assert collect_tuples(written_df, "discount_pct", "promo_flag", "description") == [
        (0, 0, None)
    ]


def test_upsert_rewrites_only_files_with_matching_keys(
    spark, weekly, monkeypatch, configure
):
    monkeypatch.setattr(table_module, "SMALL_TABLE_BYTES", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    weekly.replace(
        make_df(
            spark,
            WEEKLY.schema,
            make_weekly_rows("A", range(20)) + make_weekly_rows("B", range(20)),
        )
    )

    for week in (3, 4, 3):
        files_before = set(weekly.read().inputFiles())
        updates_df = make_df(
            spark,
            WEEKLY.schema,
            make_weekly_rows("A", [99], start=week)
            + make_weekly_rows("C", [5], start=week),
        )
        weekly.replace_where(updates_df.select(*WEEK_KEY), updates_df)
        assert (
            len(files_before - set(weekly.read().inputFiles())) == 1 < len(files_before)
        )

    expected = (
        make_weekly_rows("A", [0, 1, 2, 99, 99, *range(5, 20)])
        + make_weekly_rows("B", range(20))
        + make_weekly_rows("C", [5, 5], start=3)
    )
    assert collect_tuples(weekly.read()) == sorted(expected)
    active_file_names = {path.rpartition("/")[2] for path in weekly.read().inputFiles()}
    assert len(weekly.superseded()) == 3
    assert not active_file_names & {
        path.rpartition("/")[2] for path in weekly.superseded()
    }


def test_seed_data_is_never_modified(spark, weekly, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "SMALL_TABLE_BYTES", 0)
    seed_path = str(tmp_path / "original")
    rows = make_weekly_rows("A", range(8))
    make_df(spark, WEEKLY.schema, rows).repartition(4).write.parquet(seed_path)
    updates_df = make_df(spark, WEEKLY.schema, make_weekly_rows("A", [99]))

    weekly.start_from(seed_path).replace_where(updates_df.select(*WEEK_KEY), updates_df)

    assert collect_tuples(weekly.read()) == make_weekly_rows("A", [99, *range(1, 8)])
    assert collect_tuples(spark.read.parquet(seed_path)) == rows
    assert weekly.superseded() == []
    with pytest.raises(ValueError, match="already holds data"):
        weekly.start_from(seed_path)


@pytest.mark.parametrize(
    ("units_type", "partitions"), [("decimal(38, 18)", []), ("double", ["sku_id"])]
)
def test_seed_data_with_different_types_or_partitioning_is_converted(
    spark, weekly, tmp_path, units_type, partitions
):
    seed_path = str(tmp_path / "original")
    df = make_df(spark, WEEKLY.schema, make_weekly_rows("A", [1]))
    df.withColumn("units_week", df.units_week.cast(units_type)).write.parquet(
        seed_path, partitionBy=partitions
    )
    weekly.start_from(seed_path).append(
        make_df(spark, WEEKLY.schema, make_weekly_rows("B", [2]))
    )
    assert collect_tuples(weekly.read()) == make_weekly_rows(
        "A", [1]
    ) + make_weekly_rows("B", [2])


def test_schema_evolution_adds_only_nullable_columns(spark, tmp_path):
    Table(spark, tmp_path).replace(
        make_df(spark, "id long, source_file string", [(1, "old.csv")])
    )
    with pytest.raises(ValueError, match="not-null"):
        Table(spark, tmp_path, LINE_ITEMS).create()

    staging = Table(spark, tmp_path, STAGING).create()
    staging.append(
        make_df(
            spark,
            "id long, source_file string, brand_raw string",
            [(2, "new.csv", "ACME")],
        )
    )
    version = staging.latest()
    assert staging.create().latest() == version
    assert collect_tuples(staging.read(), "id", "brand_raw") == [(1, None), (2, "ACME")]


def test_undeclared_columns_are_preserved(spark, tmp_path):
    seed_df = make_df(
        spark,
        "id long, source_file string, `clerk note` string",
        [(7, "old.csv", "seen")],
    )
    seed_df.write.parquet(f"{tmp_path}/old")
    staging = (
        Table(spark, tmp_path / "staging", STAGING)
        .start_from(f"{tmp_path}/old")
        .create()
    )
    assert staging.last_id() == 7
    new_df = make_df(
        spark, "id long, source_file string", [(8, "new.csv"), (9, "newer.csv")]
    )
    staging.append(new_df.limit(1))
    staging.replace_where(new_df.select("source_file"), new_df)
    assert collect_tuples(staging.read(), "id", "clerk note") == [
        (7, "seen"),
        (8, None),
        (9, None),
    ]
    assert Table(spark, staging.folder, STAGING).latest().note["last_id"] == 9


def test_conflicting_concurrent_write_is_not_committed(spark, weekly):
    pending_df, concurrent_df = (
        make_df(spark, WEEKLY.schema, make_weekly_rows(sku, [1])) for sku in "AB"
    )
    touched = weekly.touched_by(pending_df.select(*WEEK_KEY))
    Table(spark, weekly.folder, WEEKLY).append(concurrent_df)
    with pytest.raises(FileExistsError):
        weekly.swap(touched, pending_df)
    assert collect_tuples(weekly.read()) == make_weekly_rows("B", [1])


def test_compaction_preserves_rows_and_position(spark, weekly):
    for position, sku in enumerate("ABC"):
        weekly.append(
            make_df(spark, WEEKLY.schema, make_weekly_rows(sku, [1])), position
        )
    weekly.compact()
    assert (
        len(weekly.read().inputFiles()),
        weekly.read().count(),
        weekly.position(),
    ) == (1, 3, 2)


def test_copied_folder_is_an_independent_table(spark, tmp_path):
    Table(spark, tmp_path / "here").append(spark.range(3))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = Table(spark, tmp_path / "there").read()
    assert copied_df.count() == 3 and all(
        "/there/" in path for path in copied_df.inputFiles()
    )


def test_constraint_violations_are_counted(spark):
    rows = [
        *make_weekly_rows("A", [1]) * 3,
        (week_date(0), None, None, None, None, 0),
        (week_date(0), None, 1.0, None, None, 0),
    ]
    violations_df = count_constraint_violations(
        make_df(spark, WEEKLY.schema, rows), WEEKLY
    )
    assert dict(collect_tuples(violations_df, "rule_name", "violations")) == {
        "not_null(week_start)": 0,
        "not_null(sku_id)": 2,
        "not_null(units_week)": 1,
        "not_null(promo_flag_week)": 0,
        "unique(week_start, sku_id)": 2,
    }
