"""End-to-end CLI tests using a directory of synthetic invoices."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from shelfcast.cli import main
from shelfcast.sources.table import Table
from tests.building import export, item, collect_tuples, week_date, write_files

EXACT_FIT_ARGS = ("--learning-rate", "1", "--min-leaf-rows", "2")


def build_invoice_exports(weeks: range) -> dict[str, str]:
    return {
        f"{week:03}.csv": export(
            *(
                item(str(week), sku, str(week_date(week)), units)
                for sku, units in ("A3", "B9")
            )
        )
        for week in weeks
    }


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args: str) -> str:
        main(["--warehouse", warehouse.folder, *args])
        return capsys.readouterr().out

    return run_command


def test_each_stage_runs_from_persisted_output_of_previous_stage(
    spark, run, warehouse, tmp_path, caplog
):
    inbox = write_files(
        tmp_path / "inbox",
        {**build_invoice_exports(range(30)), "bad.csv": "Export failed"},
    )
    run("setup")
    run("refresh", inbox)
    assert {
        "loaded: 30 files, 60 rows inserted, 0 skipped",
        "Rejected bad.csv: no_detail",
    } <= set(caplog.messages)
    run("load", write_files(tmp_path / "inbox", build_invoice_exports(range(30, 32))))
    assert "|inserted    |4    |" in run("weekly", "--only-new")

    train_dir, test_dir = run("dataset", "--test-weeks", "4").split()
    assert (
        spark.read.parquet(train_dir).count(),
        spark.read.parquet(test_dir).count(),
    ) == (38, 8)
    assert "|0         |NULL  |8     |0.0|0.0 |" in run("baseline")

    report = json.loads(
        run("train", "--max-rounds", "2", *EXACT_FIT_ARGS, "--untouched-test")
    )
    assert report["model"] == report["baseline"]
    assert report["model"].items() >= {"n_rows": 8, "mae": 0, "rmse": 0}.items()
    run("forecast")
    assert collect_tuples(
        warehouse.model_forecast.read(), "forecast_week", "prediction"
    ) == [(week_date(32), 3), (week_date(32), 9)]
    run("report", "--of-model")
    assert (
        Table(spark, f"{warehouse.folder}/reports/model/sku_scorecard").read().count()
        == 2
    )

    assert "unique(invoice_num, sku_id)|0 " in run("check")
    run("reset")
    assert all(table.read().isEmpty() for table in warehouse.declared_tables)
    assert "/line_items/data/" in run("superseded")


def test_run_all_executes_full_pipeline(run, tmp_path):
    inbox = write_files(tmp_path / "inbox", build_invoice_exports(range(40)))
    assert "|B     |25     |" in run("run-all", inbox, "--min-weeks", "20")


def test_setup_imports_existing_tables(run, warehouse, small_dir):
    run("setup", "--line-items", f"{small_dir}/line_items.parquet")
    run("weekly")
    total_units = warehouse.line_items.read().selectExpr("double(sum(units))").first()
    assert warehouse.weekly.read().selectExpr(
        "sum(units_week)"
    ).first() == pytest.approx(total_units)


def test_lists_all_skus_and_rejected_files(run, tmp_path):
    lines = (
        item(str(week), f"S{sku}", str(week_date(week)))
        for week in range(23)
        for sku in range(25)
    )
    empty_files = {f"bad{i}.csv": "" for i in range(60)}
    inbox = write_files(tmp_path / "inbox", {"all.csv": export(*lines), **empty_files})
    run("run-all", inbox)
    assert len(run("show", "sku_errors").splitlines()) == 1 + 25
    assert run("rejected").count(",empty") == 60
    run("load", write_files(tmp_path / "inbox", {"bad0.csv": export(item("mended"))}))
    assert run("rejected").count(",empty") == 59


def test_datasets_round_trip_through_external_tool(run, tmp_path):
    run("refresh", write_files(tmp_path / "inbox", build_invoice_exports(range(30))))
    run("dataset", "--export", str(tmp_path / "ours"))
    external_dir = tmp_path / "theirs"
    external_dir.mkdir()
    with pytest.raises(FileNotFoundError):
        run("baseline", "--datasets", str(external_dir))
    for split, dtype in {
        "train": "datetime64[ns]",
        "test": "datetime64[us, UTC]",
    }.items():
        df = pd.read_parquet(tmp_path / "ours" / f"{split}.parquet").astype(
            {"week_start": dtype, "month": "int64"}
        )
        df.iloc[:, ::-1].to_parquet(external_dir / f"{split}.parquet")

    assert run("baseline", "--datasets", str(external_dir)) == run("baseline")
    assert run("train", "--max-rounds", "1", "--datasets", str(external_dir)) == run(
        "train", "--max-rounds", "1"
    )
    df.drop(columns="lag_2").to_parquet(external_dir / "test.parquet")
    with pytest.raises(ValueError, match="lag_2"):
        run("baseline", "--datasets", str(external_dir))


def test_corrections_and_planning_commands(run, warehouse, tmp_path, odd_dir):
    inbox = write_files(
        tmp_path / "inbox",
        {
            **build_invoice_exports(range(30)),
            "short.csv": export(item("x", day="6/14/23")),
        },
    )
    run("load", inbox)
    run("quarantine", inbox)
    assert "|recovered|1 " in run("replay", "--date-formats", "m/d/yy")
    write_files(
        tmp_path / "inbox", {"000.csv": export(item("0", day=str(week_date(0))))}
    )
    assert "000.csv,2,1,0," in run("correct", inbox)
    assert "no_lead_time" in run("plan", f"{odd_dir}/lead_times.parquet")
    assert not json.loads(run("tune", "--max-rounds", "1", "--trial", "4,0.5,2,1"))[
        "released"
    ]
    assert "|archive|" in run("history", inbox, f"{odd_dir}/sku_weekly.parquet")
    assert "repeated_key" in run(
        "repair", "sku_weekly", f"{odd_dir}/unchecked_sku_weekly.parquet"
    )
