"""Plans that replay a stored table through a streaming job and return the final output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from shelfcast.plans import inputs
from shelfcast.plans.boosted import (
    ROW_KEY_SCHEMA,
    empty_if_untrainable,
    train_and_save_model,
)
from shelfcast.schemas import EXPORTS, WEEKLY
from shelfcast.session import create_scratch_folder
from shelfcast.sources.table import Table
from shelfcast.streaming import invoices, series, weekly
from shelfcast.streaming.replay import replay


def _replay_as_stream(
    df: DataFrame, order_by: str, job: Callable[[DataFrame, Table], StreamingQuery]
) -> DataFrame:
    folder = create_scratch_folder(df.sparkSession)
    sink = Table(df.sparkSession, f"{folder}/result")
    replay(df, order_by, f"{folder}/inbox", lambda stream: job(stream, sink))
    return sink.read()


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports in arrival order and return the resulting line items."""
    return _replay_as_stream(
        inputs.read_table(spark, data_dir, EXPORTS),
        "received_at",
        invoices.ingest_invoices,
    )


def stream_file_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming files by day and status."""
    return _replay_as_stream(
        inputs.read_table(spark, data_dir, EXPORTS),
        "received_at",
        invoices.monitor_files,
    )


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly demand from line items streamed in load order."""
    lines = inputs.line_items(spark, data_dir).drop(
        "source_file", "invoice_num", "description", "reg_unit_price"
    )
    return _replay_as_stream(lines, "id", weekly.follow_line_items).select(
        *WEEKLY.columns
    )


def stream_staging_to_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate streamed staging rows, then aggregate them into weekly demand."""
    totals = _replay_as_stream(
        inputs.staging(spark, data_dir), "id", weekly.follow_staging
    )
    return totals.select(*WEEKLY.columns, "n_lines")


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features for each SKU."""
    features = _replay_as_stream(
        inputs.weekly(spark, data_dir), "week_start", series.keep_latest_features
    )
    return features.select(*series.FEATURE_COLUMNS)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline error metrics by week and promotion flag as actuals arrive."""
    return _replay_as_stream(
        inputs.weekly(spark, data_dir), "week_start", series.monitor_errors
    ).select(*series.ERROR_COLUMNS)


@empty_if_untrainable(
    f"{ROW_KEY_SCHEMA}, lag_1 double, roll_mean_8 double, prediction double"
)
def stream_model_scoring(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save a model, then use it to score each weekly row on arrival."""
    store = train_and_save_model(spark, data_dir, settings)
    return _replay_as_stream(
        inputs.weekly(spark, data_dir),
        "week_start",
        lambda stream, sink: series.score_arrivals(stream, store, sink),
    )
