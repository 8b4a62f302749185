"""The command line: one command per job, each working on the warehouse in a folder."""

from __future__ import annotations

import csv
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from shelfcast.functions.parsing import DATE_FORMATS
from shelfcast.jobs import chains, corrections, loading, planning, reports, training
from shelfcast.jobs.datasets import build_datasets, build_datasets_at_cutoff
from shelfcast.jobs.weekly import rebuild_weekly, upsert_weekly
from shelfcast.models.boosting import BoostingSettings
from shelfcast.models.store import ModelStore
from shelfcast.models.validation import DEFAULT_TRIALS, TUNED_SETTINGS
from shelfcast.operators.constraints import count_constraint_violations
from shelfcast.operators.naive import BASELINE_RULE, NAIVE_RULES, score_naive
from shelfcast.operators.splits import TEST, TRAIN, SplitRules
from shelfcast.schemas import LINE_ITEMS, WEEKLY
from shelfcast.session import build_session
from shelfcast.sources.datasets import Datasets, PlainDatasets, SplitRows
from shelfcast.sources.exports import archive_exports, stream_exports
from shelfcast.sources.filesystem import escape_glob, exists
from shelfcast.sources.table import Table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.invoices import load_continuously

Command = Callable[[Warehouse, Namespace], None]


def setup(warehouse: Warehouse, options: Namespace) -> None:
    """Create or migrate the stored tables, optionally starting them from existing Parquet data."""
    for table in warehouse.declared_tables:
        if path := getattr(options, table.spec.name):
            table.start_from(path)
    warehouse.set_up()


def reset(warehouse: Warehouse, options: Namespace) -> None:
    """Empty staging, line items and weekly demand, and restart their ids."""
    warehouse.reset()


def load(warehouse: Warehouse, options: Namespace) -> None:
    """Load new invoice exports."""
    loading.load_exports(warehouse, options.exports, options.date_formats)


def refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild staging, line items and weekly demand from the exports alone."""
    chains.full_refresh(warehouse, options.exports, options.date_formats)


def watch(warehouse: Warehouse, options: Namespace) -> None:
    """Load exports and update weekly demand as files arrive in a folder."""
    files = stream_exports(warehouse.spark, options.exports)
    load_continuously(
        files, warehouse, options.every, options.date_formats
    ).awaitTermination()


def archive(warehouse: Warehouse, options: Namespace) -> None:
    """Pack a folder of exports into one Parquet archive, which loads much faster than small files."""
    archive_exports(warehouse.spark, options.exports, options.archive)


def quarantine(warehouse: Warehouse, options: Namespace) -> None:
    """Set aside the item lines that a load has to drop."""
    _show(
        loading.quarantine_lines(warehouse, options.exports, options.date_formats)
        .groupBy("reason")
        .count()
    )


def replay(warehouse: Warehouse, options: Namespace) -> None:
    """Store the quarantined lines that further date formats make usable."""
    _show(
        corrections.replay_quarantine(warehouse, options.date_formats)
        .groupBy("outcome")
        .count()
    )


def correct(warehouse: Warehouse, options: Namespace) -> None:
    """Apply files that came again with other lines, and revise weekly demand."""
    _print_csv(
        corrections.reload_corrected_files(
            warehouse, options.exports, options.date_formats
        )
    )


def repair(warehouse: Warehouse, options: Namespace) -> None:
    """Replace a stored table with the sound rows of Parquet data that was written without checks."""
    table = {table.spec.name: table for table in warehouse.declared_tables}[
        options.table
    ]
    _show(
        corrections.repair_table(_read_parquet(warehouse, options.unchecked), table)
        .groupBy("outcome")
        .count()
    )


def rejected(warehouse: Warehouse, options: Namespace) -> None:
    """List every file whose latest load failed, and why."""
    _print_csv(loading.get_rejected_exports(warehouse).orderBy("source_file"))


def show(warehouse: Warehouse, options: Namespace) -> None:
    """Print every row of a table in the warehouse, such as sku_errors."""
    _print_csv(Table(warehouse.spark, f"{warehouse.folder}/{options.table}").read())


def recover(warehouse: Warehouse, options: Namespace) -> None:
    """Store the staged lines that never reached the line items."""
    print(f"Recovered {loading.recover_staged_lines(warehouse).count()} lines")


def check(warehouse: Warehouse, options: Namespace) -> None:
    """Count the stored rows that break a not-null rule or a unique key."""
    for table in warehouse.declared_tables:
        _show(count_constraint_violations(table.read(), table.spec))


def superseded(warehouse: Warehouse, options: Namespace) -> None:
    """List the files and folders that no current version uses any more. Nothing is deleted."""
    for folder in (*warehouse.versioned_folders, _get_model_store(warehouse)):
        for path in folder.superseded():
            print(path)


def weekly(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild weekly demand from the line items."""
    if options.only_new:
        _show(upsert_weekly(warehouse).groupBy("merge_action").count())
    else:
        rebuild_weekly(warehouse)


def dataset(warehouse: Warehouse, options: Namespace) -> None:
    """Build the train and test sets from weekly demand."""
    datasets = (
        Datasets(warehouse.spark, options.datasets)
        if options.datasets
        else warehouse.datasets
    )
    rules = _settings_from_options(SplitRules, options)
    if options.at_cutoff:
        build_datasets_at_cutoff(warehouse.weekly.read(), datasets, rules.test_weeks)
    else:
        build_datasets(warehouse.weekly.read(), datasets, rules)
    if options.export:
        PlainDatasets(warehouse.spark, options.export).write(datasets.read())
    print(datasets.location(TRAIN), datasets.location(TEST), sep="\n")


def baseline(warehouse: Warehouse, options: Namespace) -> None:
    """Evaluate the naive forecast on the test set."""
    _show(
        reports.evaluate_baseline(
            _get_datasets(warehouse, options), options.rule
        ).orderBy("error_rank")
    )


def report(warehouse: Warehouse, options: Namespace) -> None:
    """Write the error analysis of the naive forecast, or of the saved model."""
    datasets = _get_datasets(warehouse, options)
    if options.of_model:
        name = "model"
        scored = training.score_test_rows(datasets, _get_model_store(warehouse))
    else:
        name = options.rule
        scored = score_naive(datasets.train_and_test()[1], options.rule)
    _show(reports.write_error_report(scored, f"{warehouse.folder}/reports/{name}"))


def train(warehouse: Warehouse, options: Namespace) -> None:
    """Train, test and save the boosted model."""
    store = _get_model_store(warehouse)
    settings = _settings_from_options(BoostingSettings, options)
    training.train_model(
        _get_datasets(warehouse, options),
        store,
        settings,
        stop_on_test=not options.untouched_test,
    )
    _print_training_report(store)


def tune(warehouse: Warehouse, options: Namespace) -> None:
    """Tune and retrain the model, and put it into use if it beats the naive forecast on the newest weeks."""
    trials = options.trial or DEFAULT_TRIALS
    base = _settings_from_options(BoostingSettings, options)
    folder = f"{warehouse.folder}/tuning"
    release = training.tune_and_release(
        warehouse.weekly.read(), _get_model_store(warehouse), folder, trials, base
    )
    print(json.dumps(release.decision, indent=2))


def plan(warehouse: Warehouse, options: Namespace) -> None:
    """Publish each SKU's forecast, interval and reorder points as the table inventory_plan."""
    _show(
        planning.publish_inventory_plan(
            warehouse, _read_parquet(warehouse, options.lead_times)
        )
        .groupBy("status")
        .count()
    )


def forecast(warehouse: Warehouse, options: Namespace) -> None:
    """Forecast each SKU's next week with the saved model."""
    _show(
        training.publish_model_forecast(
            warehouse.weekly.read(),
            _get_model_store(warehouse),
            warehouse.model_forecast,
        )
    )


def run_all(warehouse: Warehouse, options: Namespace) -> None:
    """Refresh everything from the exports, build the datasets and publish the naive error as the table sku_errors."""
    rules = _settings_from_options(SplitRules, options)
    per_sku = chains.refresh_and_evaluate(
        warehouse, options.exports, rules, options.date_formats
    )
    _show(per_sku.orderBy("mae", ascending=False))


def history(warehouse: Warehouse, options: Namespace) -> None:
    """Load new exports, join their weeks with archived ones and build the datasets from the whole history."""
    archived = _read_parquet(warehouse, options.archived)
    rules = _settings_from_options(SplitRules, options)
    weeks = chains.extend_history(
        warehouse, options.exports, archived, rules, options.date_formats
    )
    _show(weeks.groupBy("origin").count())


def run_weekly(warehouse: Warehouse, options: Namespace) -> None:
    """Load new exports, update weekly demand and publish the naive forecast."""
    _show(chains.weekly_run(warehouse, options.exports, options.date_formats))


def retrain(warehouse: Warehouse, options: Namespace) -> None:
    """Load new exports, rebuild weekly demand and the datasets, and train the model again."""
    rules = _settings_from_options(SplitRules, options)
    settings = _settings_from_options(BoostingSettings, options)
    chains.retrain(
        warehouse,
        options.exports,
        _get_model_store(warehouse),
        rules,
        settings,
        options.date_formats,
    )
    _print_training_report(_get_model_store(warehouse))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfcast",
        description="Weekly demand forecasting from supplier invoices.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *parents: ArgumentParser) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    dates, datasets, rule = (ArgumentParser(add_help=False) for _ in range(3))
    dates.add_argument(
        "--date-formats",
        nargs="+",
        default=DATE_FORMATS,
        help="tried in this order: %(default)s",
    )
    exports = ArgumentParser(add_help=False, parents=[dates])
    exports.add_argument(
        "exports", help="a CSV file, a folder of them, or a .parquet archive of them"
    )
    datasets.add_argument(
        "--datasets",
        help="another folder of datasets, or one with train.parquet and test.parquet",
    )
    rule.add_argument(
        "--rule",
        choices=NAIVE_RULES,
        default=BASELINE_RULE,
        help="the column to copy as forecast",
    )
    rules = _build_settings_parser(SplitRules)
    settings = _build_settings_parser(BoostingSettings)

    setting_up = add(setup)
    for spec in Warehouse.DECLARED:
        setting_up.add_argument(
            _to_cli_flag(spec.name),
            metavar="PARQUET",
            help="start this table from existing data",
        )
    add(reset)
    add(load, exports)
    add(refresh, exports)
    add(watch, exports).add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    add(archive, exports).add_argument(
        "archive", help="a new path that ends in .parquet"
    )
    add(quarantine, exports)
    add(replay, dates)
    add(correct, exports)
    repairing = add(repair)
    repairing.add_argument("table", choices=[LINE_ITEMS.name, WEEKLY.name])
    repairing.add_argument(
        "unchecked", help="Parquet data with the table's columns and a unique row_no"
    )
    add(rejected)
    add(show).add_argument("table", help="its folder in the warehouse")
    add(recover)
    add(check)
    add(superseded)
    add(weekly).add_argument(
        "--only-new", action="store_true", help="upsert only the rows with new lines"
    )
    building = add(dataset, datasets, rules)
    building.add_argument(
        "--at-cutoff", action="store_true", help="split all SKUs at one date"
    )
    building.add_argument(
        "--export",
        metavar="FOLDER",
        help="also write a new train.parquet and test.parquet there",
    )
    add(baseline, datasets, rule)
    add(report, datasets, rule).add_argument(
        "--of-model", action="store_true", help="analyse the saved model"
    )
    add(train, datasets, settings).add_argument(
        "--untouched-test",
        action="store_true",
        help="choose the number of trees on held-out train rows",
    )
    add(tune, settings).add_argument(
        "--trial", type=_trial, action="append", help=",".join(TUNED_SETTINGS)
    )
    add(plan).add_argument(
        "lead_times", help="Parquet data with sku_id, valid_from and lead_time_days"
    )
    add(forecast)
    add(history, exports, rules).add_argument(
        "archived", help="Parquet data with the weekly columns"
    )
    add(run_all, exports, rules)
    add(run_weekly, exports)
    add(retrain, exports, rules, settings)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    options.command(Warehouse(build_session(), options.warehouse), options)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_settings_parser(settings: type) -> ArgumentParser:
    """One option per field of a dataclass."""
    parser = ArgumentParser(add_help=False)
    for field in fields(settings):
        parser.add_argument(
            _to_cli_flag(field.name),
            type=type(field.default),
            default=field.default,
            help="%(default)s",
        )
    return parser


def _settings_from_options(settings: type, options: Namespace):
    return settings(
        **{field.name: getattr(options, field.name) for field in fields(settings)}
    )


def _trial(text: str) -> tuple[int, float, int, float]:
    leaves, rate, rows, fraction = text.split(",")
    return int(leaves), float(rate), int(rows), float(fraction)


def _read_parquet(warehouse: Warehouse, path: str) -> DataFrame:
    return warehouse.spark.read.parquet(escape_glob(path))


def _get_datasets(warehouse: Warehouse, options: Namespace) -> SplitRows:
    if not options.datasets:
        return warehouse.datasets
    is_own = exists(warehouse.spark, f"{options.datasets}/versions")
    return (Datasets if is_own else PlainDatasets)(warehouse.spark, options.datasets)


def _get_model_store(warehouse: Warehouse) -> ModelStore:
    return ModelStore(warehouse.spark, f"{warehouse.folder}/model")


def _show(rows: DataFrame) -> None:
    rows.show(truncate=False)


def _print_csv(rows: DataFrame) -> None:
    """Print rows as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(rows.columns)
    writer.writerows(rows.toLocalIterator())


def _print_training_report(store: ModelStore) -> None:
    print(
        json.dumps(
            {name: value for name, value in store.report().items() if name != "curve"},
            indent=2,
        )
    )
