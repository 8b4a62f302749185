"""End-to-end pipelines that start from invoice exports. Each stage reads only the previous stage's saved output."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.parsing import DATE_FORMATS
from shelfcast.jobs.datasets import build_datasets
from shelfcast.jobs.loading import load_exports, store_delivery
from shelfcast.jobs.training import TrainingRun, train_model
from shelfcast.jobs.weekly import rebuild_weekly, refresh_weekly
from shelfcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from shelfcast.models.store import ModelStore
from shelfcast.operators.features import latest_features
from shelfcast.operators.loading import LoadConfig, prepare_delivery
from shelfcast.operators.naive import BASELINE_RULE, compute_holdout_errors
from shelfcast.operators.splits import DEFAULT_SPLIT_CONFIG, SplitRules
from shelfcast.operators.weekly import merge_histories
from shelfcast.schemas import HISTORY_FEATURES, WEEKLY
from shelfcast.session import spooled
from shelfcast.sources.exports import read_exports
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def full_refresh(
    warehouse: Warehouse, path: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame | None:
    """Truncate staging, line items and weekly demand, and reload them from the exports at ``path``.

    Returns the load summary. Tables are truncated only after every file has been read and parsed. If there are
    no CSV files, nothing is changed and ``None`` is returned, so a wrong path cannot wipe the tables.
    """
    files = read_exports(warehouse.spark, path)
    with spooled(
        prepare_delivery(files, None, LoadConfig(date_formats=date_formats))
    ) as delivery:
        if delivery.isEmpty():
            log.warning("There are no CSV files at %s; nothing was changed", path)
            return None
        load_summary = store_delivery(warehouse.reset(), delivery)
    rebuild_weekly(warehouse)
    return load_summary


def refresh_and_evaluate(
    warehouse: Warehouse,
    path: str,
    split_config: SplitRules = DEFAULT_SPLIT_CONFIG,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Run a full refresh, build the datasets and publish the naive forecast's error for every SKU."""
    full_refresh(warehouse.set_up(), path, date_formats)
    build_datasets(warehouse.weekly.read(), warehouse.datasets, split_config)
    return warehouse.sku_errors.replace(
        compute_holdout_errors(warehouse.datasets.read())
    )


def extend_history(
    warehouse: Warehouse,
    path: str,
    archived: DataFrame,
    split_config: SplitRules = DEFAULT_SPLIT_CONFIG,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Load new exports, publish weekly demand merged with ``archived``, and build the datasets.

    ``archived`` holds the weeks whose line items are no longer available.
    """
    load_exports(warehouse, path, date_formats)
    refresh_weekly(warehouse)
    history = warehouse.history.replace(
        merge_histories(archived, warehouse.weekly.read())
    )
    build_datasets(history.select(*WEEKLY.columns), warehouse.datasets, split_config)
    return history


def weekly_run(
    warehouse: Warehouse, path: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Load new exports, update weekly demand and publish each SKU's naive forecast."""
    load_exports(warehouse, path, date_formats)
    refresh_weekly(warehouse)
    forecast = latest_features(warehouse.weekly.read()).select(
        "sku_id",
        "week_start",
        "units_week",
        "history_weeks",
        *HISTORY_FEATURES,
        "forecast_week",
        col(BASELINE_RULE).alias("prediction"),
    )
    return warehouse.naive_forecast.replace(forecast)


def retrain(
    warehouse: Warehouse,
    path: str,
    store: ModelStore,
    split_config: SplitRules = DEFAULT_SPLIT_CONFIG,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> TrainingRun:
    """Load new exports, rebuild weekly demand and the datasets, then train, score and save the model."""
    load_exports(warehouse, path, date_formats)
    rebuild_weekly(warehouse)
    build_datasets(warehouse.weekly.read(), warehouse.datasets, split_config)
    return train_model(warehouse.datasets, store, settings)
