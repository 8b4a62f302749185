"""Jobs that build and save the train and test sets."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, Row

from shelfcast.functions.sql_text import array, named_columns
from shelfcast.operators import splits
from shelfcast.operators.splits import DEFAULT_SPLIT_CONFIG, SplitRules
from shelfcast.sources.datasets import Datasets

log = logging.getLogger(__name__)


def build_datasets(
    weekly: DataFrame,
    datasets: Datasets,
    split_config: SplitRules = DEFAULT_SPLIT_CONFIG,
) -> list[Row]:
    """Save train and test sets, holding out each SKU's most recent rows.

    Returns the row count, SKU count and week range after each stage, collected as observed metrics during the write.
    """
    observation = Observation()
    labelled = splits.assign_splits(weekly, split_config).observe(
        observation,
        *named_columns(stages=array(splits.build_funnel_stage_exprs(split_config))),
    )
    datasets.replace(splits.get_train_test_rows(labelled))
    stages = observation.get["stages"]
    for stage in stages:
        log.info("Stage %d, %s: %d rows of %d SKUs, weeks %s to %s", *stage)
    return stages


def build_datasets_at_cutoff(
    weekly: DataFrame,
    datasets: Datasets,
    test_weeks: int = DEFAULT_SPLIT_CONFIG.test_weeks,
) -> date | None:
    """Save train and test sets split at the same cutoff for all SKUs. Returns the last training week."""
    split_rows, cutoff = splits.split_at_cutoff(weekly, test_weeks)
    datasets.replace(split_rows)
    log.info("Train rows end with the week of %s", cutoff)
    return cutoff
