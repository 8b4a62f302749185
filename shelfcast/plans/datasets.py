"""Queries for feature engineering and building the train and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.jobs.datasets import build_datasets, build_datasets_at_cutoff
from shelfcast.jobs.weekly import rebuild_weekly
from shelfcast.models.encoding import with_sku_codes
from shelfcast.operators import features, sketches, splits
from shelfcast.operators.splits import (
    DEFAULT_SPLIT_CONFIG,
    LONG_HISTORY_SPLIT_CONFIG,
    TRAIN,
)
from shelfcast.plans import inputs
from shelfcast.schemas import DATASET_COLUMNS, LINE_ITEMS, NUMERIC_INPUTS, TARGET
from shelfcast.session import create_scratch_folder
from shelfcast.sources.datasets import Datasets


def save_default_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    """Save the default train and test sets for queries that read saved datasets."""
    datasets = Datasets(spark, create_scratch_folder(spark))
    datasets.replace(splits.split_per_sku(inputs.weekly(spark, data_dir)))
    return datasets


def forecast_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the train and test sets, holding out each SKU's last six trainable rows."""
    datasets = Datasets(spark, create_scratch_folder(spark))
    build_datasets(inputs.weekly(spark, data_dir), datasets)
    return datasets.read()


def line_items_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train and test sets from line items, for SKUs with at least twenty training weeks."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, LINE_ITEMS)
    rebuild_weekly(warehouse)
    build_datasets(
        warehouse.weekly.read(), warehouse.datasets, LONG_HISTORY_SPLIT_CONFIG
    )
    return warehouse.datasets.read()


def global_cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the train and test sets, holding out the same six weeks for all SKUs."""
    datasets = Datasets(spark, create_scratch_folder(spark))
    cutoff = build_datasets_at_cutoff(inputs.weekly(spark, data_dir), datasets)
    return datasets.read().select(
        *DATASET_COLUMNS, lit(cutoff).cast("date").alias("cutoff_week"), "split"
    )


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and the target for SKUs with enough history, keeping rows with nulls."""
    return features.build_features_with_min_history(
        inputs.weekly(spark, data_dir), DEFAULT_SPLIT_CONFIG.min_weeks
    )


def calendar_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling means and the target by calendar week, filling missing weeks with zero demand."""
    return features.build_gap_filled_features(inputs.weekly(spark, data_dir))


def sku_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each SKU is included in or excluded from the dataset."""
    return splits.compute_sku_eligibility(inputs.weekly(spark, data_dir))


def dataset_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and SKUs remaining after each stage of the dataset build."""
    return splits.compute_stage_funnel(inputs.weekly(spark, data_dir))


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each split."""
    return splits.preview_splits(inputs.weekly(spark, data_dir))


def model_input_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model-agnostic numeric features and the label; SKUs not seen in training get a null code."""
    dataset_df, _ = splits.split_at_cutoff(inputs.weekly(spark, data_dir))
    encoded_df = with_sku_codes(dataset_df, splits.filter_split(dataset_df, TRAIN))
    return encoded_df.select(
        "sku_id", "week_start", "split", "sku_code", *NUMERIC_INPUTS, TARGET
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature's distribution in the train and test sets to detect drift."""
    return sketches.profile_features(
        splits.split_per_sku(inputs.weekly(spark, data_dir))
    )
