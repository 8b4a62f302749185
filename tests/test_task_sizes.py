"""Tests that weekly series sorts scale their task count with row count, even with few shuffle partitions configured."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcast import session
from shelfcast.operators.inventory import backtest_reorder_points
from shelfcast.operators.splits import assign_splits
from shelfcast.operators.weekly import merge_histories
from shelfcast.plans import demand
from shelfcast.schemas import LEAD_TIMES, WEEKLY
from tests.building import make_df, make_weekly_rows, week_date
from tests.comparing import assert_same_rows

SKUS = [f"S{i}" for i in range(200)]


@pytest.fixture
def weekly(spark):
    units = [week * 7 % 11 for week in range(30)]
    return make_df(
        spark,
        WEEKLY.schema,
        [row for sku in SKUS for row in make_weekly_rows(sku, units)],
    )


@pytest.fixture
def assert_spread(configure, monkeypatch):
    """Return a check that a lower rows-per-task limit gives the same rows, with under 20% in any partition."""
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def check(build_df) -> None:
        expected_df = build_df()
        monkeypatch.setattr(session, "SORTED_ROWS_PER_TASK", 400)
        actual_df = session.materialize(build_df())
        partition_sizes = [
            size
            for _, size in actual_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 5
        assert_same_rows(actual_df, expected_df)

    return check


def test_reorder_point_backtest_scales_partitions(spark, weekly, assert_spread):
    lead_times_df = make_df(
        spark, LEAD_TIMES.schema, [(sku, week_date(0), 10) for sku in SKUS]
    )
    assert_spread(lambda: backtest_reorder_points(weekly, lead_times_df))


def test_merge_histories_scales_partitions(weekly, assert_spread):
    assert_spread(
        lambda: merge_histories(
            weekly.filter(col("week_start") < week_date(20)), weekly
        )
    )


def test_assign_splits_scales_partitions(weekly, assert_spread):
    assert_spread(lambda: assign_splits(weekly))


def test_weekly_history_extension_scales_partitions(spark, small_dir, assert_spread):
    assert_spread(lambda: demand.weekly_history_extension(spark, small_dir))
