"""Forecast evaluation on the saved test set."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shelfcast.operators import errors
from shelfcast.operators.naive import BASELINE_RULE, score_naive
from shelfcast.operators.splits import TEST, TRAIN
from shelfcast.session import map_concurrently
from shelfcast.sources.datasets import SplitRows
from shelfcast.sources.table import Table

log = logging.getLogger(__name__)

REPORT_TABLES = {
    "error_summary": errors.error_summary,
    "error_histogram": errors.error_histogram,
    "error_value_counts": errors.error_value_counts,
    "actual_vs_predicted": errors.scatter_points,
    "sku_scorecard": errors.sku_scorecard,
    "worst_sku_rows": errors.worst_sku_rows,
    "first_sku_rows": errors.first_sku_rows,
    "largest_errors": errors.largest_errors,
    "error_by_promotion": errors.error_by_promotion,
    "error_by_discount": errors.error_by_discount,
    "error_by_week": errors.error_by_week,
    "run_summary": errors.run_summary,
}


def evaluate_baseline(datasets: SplitRows, rule: str = BASELINE_RULE) -> DataFrame:
    """Return the naive forecast's overall error on the saved test set and the ten SKUs with the largest error."""
    split_counts = dict(datasets.read().groupBy("split").count().collect())
    log.info(
        "Read %d train rows and %d test rows",
        split_counts.get(TRAIN, 0),
        split_counts.get(TEST, 0),
    )
    _, test_df = datasets.train_and_test()
    return errors.evaluate_forecasts(score_naive(test_df, rule))


def write_error_report(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each table in ``REPORT_TABLES`` under ``output_dir`` and return the run summary.

    ``scored_df`` is re-evaluated for every table, so it should come from a single version of a saved dataset.
    """
    spark = scored_df.sparkSession

    def write_table(name: str) -> DataFrame:
        return Table(spark, f"{output_dir}/{name}").replace(
            REPORT_TABLES[name](scored_df)
        )

    tables = dict(
        zip(
            REPORT_TABLES,
            map_concurrently(spark, write_table, REPORT_TABLES),
            strict=True,
        )
    )
    return tables["run_summary"]
