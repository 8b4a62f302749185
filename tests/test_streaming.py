"""Tests that streaming results match batch results regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import os
import time
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.functions.sql_text import with_columns
from shelfcast.models.boosting import BoostingSettings
from shelfcast.operators.features import filter_scorable_rows, with_features
from shelfcast.plans import inputs, streams, streams_sql
from shelfcast.plans.boosted import train_and_save_model
from shelfcast.schemas import WEEKLY
from shelfcast.sources import exports as exports_module
from shelfcast.sources import folders
from shelfcast.sources import table as table_module
from shelfcast.sources.exports import stream_exports
from shelfcast.sources.table import Table
from shelfcast.sources.versions import VersionedFolder
from shelfcast.streaming import invoices, series, weekly
from shelfcast.streaming.replay import replay
from tests.building import export, item, collect_tuples, write_files
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "table")


@pytest.fixture
def crashing_replay(monkeypatch):
    """Return a replay function that crashes and restarts the stream after each table commits the second micro-batch."""
    original_publish = VersionedFolder.publish
    crashed_folders = []

    def publish_and_crash(folder, note, after):
        original_publish(folder, note, after)
        if note.get("position") == 1 and folder.folder not in crashed_folders:
            crashed_folders.append(folder.folder)
            raise ConnectionError

    def replay_with_retries(df, order_by, inbox, start_query):
        def start_with_retries(stream):
            for _ in range(2):
                with suppress(StreamingQueryException):
                    query = start_query(stream)
                    query.awaitTermination()
                    return query
            return start_query(stream)

        replay(df, order_by, inbox, start_with_retries)
        assert crashed_folders

    monkeypatch.setattr(VersionedFolder, "publish", publish_and_crash)
    return replay_with_retries


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if hasattr(streams_sql, name.upper())]
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, odd_dir, monkeypatch, crashing_replay, name
):
    monkeypatch.setattr(streams, "replay", crashing_replay)
    assert_same_rows(
        getattr(streams, name)(spark, odd_dir),
        run_sql(odd_dir, getattr(streams_sql, name.upper())),
    )


def test_streamed_forecasts_equal_batch_forecasts_despite_crashes(
    spark, odd_dir, tmp_path, table, crashing_replay
):
    df = inputs.weekly(spark, odd_dir)
    store = train_and_save_model(spark, odd_dir, BoostingSettings(max_rounds=2))
    crashing_replay(
        df,
        "week_start",
        f"{tmp_path}/inbox",
        lambda stream: series.score_arrivals(stream, store, table),
    )
    batch_df = store.load().predict(filter_scorable_rows(with_features(df)))
    assert collect_tuples(table.read()) == collect_tuples(
        batch_df, *table.read().columns
    )


@pytest.mark.parametrize(
    ("source", "job", "columns", "statement"),
    [
        (
            inputs.weekly,
            series.keep_latest_features,
            series.FEATURE_COLUMNS,
            streams_sql.STREAM_LATEST_FEATURES,
        ),
        (
            inputs.line_items,
            weekly.follow_line_items,
            WEEKLY.columns,
            streams_sql.STREAM_WEEKLY_DEMAND,
        ),
    ],
    ids=["latest_features", "weekly_demand"],
)
def test_handles_out_of_order_rows(
    spark, odd_dir, tmp_path, table, monkeypatch, source, job, columns, statement
):
    monkeypatch.setattr(table_module, "SMALL_TABLE_BYTES", 0)
    unordered_df = with_columns(source(spark, odd_dir), arrival="hash(*)")
    replay(
        unordered_df,
        "arrival",
        f"{tmp_path}/inbox",
        lambda stream: job(stream, table),
        batches=5,
    )
    assert table.position() == 4
    assert_same_rows(table.read().select(*columns), run_sql(odd_dir, statement))


def write_backdated_file(folder, name: str, text: str, days_ago: int) -> None:
    write_files(folder, {name: text})
    os.utime(folder / name, (time.time() - 86_400 * days_ago,) * 2)


def test_files_are_ingested_in_arrival_order_regardless_of_age(spark, tmp_path, table):
    inbox = tmp_path / "inbox"
    write_backdated_file(inbox, "z (1).csv", export(item(units="1")), days_ago=3)
    write_backdated_file(inbox, "broken.csv", export(), days_ago=2)
    write_backdated_file(
        inbox, "a.csv", export(item(units="2"), item(sku="8")), days_ago=1
    )
    invoices.ingest_invoices(stream_exports(spark, inbox), table).awaitTermination()
    write_backdated_file(
        inbox, "found again.csv", export(item(units="3"), item(sku="9")), days_ago=400
    )
    invoices.ingest_invoices(stream_exports(spark, inbox), table).awaitTermination()

    expected = [("007", "z (1).csv"), ("8", "a.csv"), ("9", "found again.csv")]
    assert collect_tuples(table.read(), "sku_id", "source_file") == expected
    assert collect_tuples(
        invoices.rejected_files(table).read(), "source_file", "status"
    ) == [("broken.csv", "no_detail")]


def test_latest_offset_detects_changes_without_listing_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(
        folders, "_entries", lambda folder: pytest.fail("The folder was listed")
    )
    os.utime(tmp_path, (1, 1))
    reader = folders._ListingReader(str(tmp_path))
    initial_offset = reader.latestOffset()
    assert reader.latestOffset() == initial_offset
    write_backdated_file(tmp_path, "a.csv", "", days_ago=400)
    updated_offset = reader.latestOffset()
    assert reader.latestOffset() == updated_offset != initial_offset
    relist_time = time.monotonic() + folders.RELIST_SECONDS
    monkeypatch.setattr(time, "monotonic", lambda: relist_time)
    assert reader.latestOffset() != updated_offset


def test_idle_folder_adds_no_version_and_new_files_are_detected_despite_unchanged_mtime(
    spark, tmp_path, table
):
    def run_monitor() -> int:
        os.utime(tmp_path / "inbox", (1, 1))
        invoices.monitor_files(
            stream_exports(spark, tmp_path / "inbox"), table
        ).awaitTermination()
        return table.position()

    write_backdated_file(tmp_path / "inbox", "a.csv", "", days_ago=1)
    assert run_monitor() == run_monitor()
    write_backdated_file(tmp_path / "inbox", "b.csv", "", days_ago=400)
    run_monitor()
    assert collect_tuples(table.read(), "n_files") == [(1,), (1,)]


def test_running_stream_updates_warehouse(spark, tmp_path, warehouse):
    inbox = tmp_path / "inbox"
    write_backdated_file(
        inbox, "a.csv", export(item("1", units="2", net="4")), days_ago=0
    )
    query = invoices.load_continuously(
        stream_exports(spark, inbox), warehouse, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_backdated_file(
            inbox,
            "_partial",
            export(item("1", units="50"), item("2", units="3", net="8")),
            days_ago=0,
        )
        (inbox / "_partial").rename(inbox / "b.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        warehouse.weekly.read(), "sku_id", "units_week", "avg_net_price"
    ) == [("007", 5, 6)]


def test_streams_handle_large_empty_hidden_and_unreadable_files_like_batch_load(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(exports_module, "LONG_EXPORT_BYTES", 1000)
    monkeypatch.setattr(exports_module, "BLOCK_BYTES", 500)
    inbox = tmp_path / "inbox"
    counts_table = Table(spark, tmp_path / "counts")
    max_content_lengths = []
    large_export = export(*(item(str(i)) for i in range(200)))
    write_files(
        inbox,
        {
            "long.csv": large_export,
            "zero.csv": "",
            "_at 10:30.csv": export(item("hidden")),
        },
    )
    (inbox / "link.csv").symlink_to(tmp_path / "nowhere")

    def unpack_spy(files_df, original_unpack=invoices.unpack_exports):
        max_content_lengths.append(
            files_df.selectExpr("max(length(content))").first()[0]
        )
        return original_unpack(files_df)

    monkeypatch.setattr(invoices, "unpack_exports", unpack_spy)
    for _ in range(2):
        invoices.ingest_invoices(stream_exports(spark, inbox), table).awaitTermination()
        invoices.monitor_files(
            stream_exports(spark, inbox), counts_table
        ).awaitTermination()

    assert (
        table.read().count() == 201 and max_content_lengths[0] < len(large_export) / 10
    )
    assert collect_tuples(invoices.rejected_files(table).read(), "status") == [
        ("empty",),
        ("unreadable",),
    ]
    expected = [("accepted", 2, 201), ("empty", 1, 0), ("unreadable", 1, 0)]
    assert (
        collect_tuples(counts_table.read(), "status", "n_files", "detail_rows")
        == expected
    )


def test_single_batch_reload_after_reset_matches_incremental_load(
    spark, tmp_path, warehouse
):
    def load_and_collect() -> list[tuple]:
        invoices.load_continuously(
            stream_exports(spark, tmp_path / "inbox"), warehouse
        ).awaitTermination()
        return collect_tuples(warehouse.line_items.read(), "source_file", "units")

    write_backdated_file(
        tmp_path / "inbox", "z.csv", export(item(units="1")), days_ago=2
    )
    load_and_collect()
    write_backdated_file(
        tmp_path / "inbox", "a.csv", export(item(units="2")), days_ago=1
    )
    incremental_rows = load_and_collect()
    warehouse.reset()
    assert load_and_collect() == incremental_rows == [("z.csv", 1)]


def test_file_arriving_between_crash_and_restart_is_ingested(
    spark, tmp_path, table, monkeypatch
):
    write_backdated_file(tmp_path / "inbox", "a.csv", export(item("1")), days_ago=2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            table, "append", lambda *args: (Table.append(table, *args), 1 / 0)
        )
        invoices.ingest_invoices(
            stream_exports(spark, tmp_path / "inbox"), table
        ).awaitTermination()
    write_backdated_file(tmp_path / "inbox", "b.csv", export(item("2")), days_ago=1)
    invoices.ingest_invoices(
        stream_exports(spark, tmp_path / "inbox"), table
    ).awaitTermination()
    assert collect_tuples(table.read(), "source_file") == [("a.csv",), ("b.csv",)]
