"""Tests that compare approximate profiles with exact counts and ranks."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.operators.sketches import (
    estimate_distinct_activity,
    estimate_price_quartiles,
)
from shelfcast.plans import (
    baseline,
    baseline_sql,
    datasets,
    datasets_sql,
    demand,
    demand_sql,
)
from shelfcast.schemas import NUMERIC_INPUTS
from tests.building import collect_tuples
from tests.comparing import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_approx_quantile(
    estimate, values: np.ndarray, quantile: float, tolerance: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1


def assert_five_number_summary(summary, values: np.ndarray) -> None:
    assert list(summary) == sorted(summary) and (summary[0], summary[-1]) == (
        values.min(),
        values.max(),
    )
    for estimate, quantile in zip(summary[1:4], (0.25, 0.5, 0.75), strict=True):
        assert_approx_quantile(estimate, values, quantile, 0.01)


def test_error_percentiles(spark, data_dir):
    groups = (
        run_sql(data_dir, baseline_sql.TRAINABLE_ROW_ERRORS)
        .to_pandas()
        .groupby("promo_flag_week")
        .abs_error
    )
    rows = collect_tuples(baseline.approx_error_quantiles(spark, data_dir))
    expected = [
        (flag, percentile, len(group))
        for flag, group in groups
        for percentile in (25, 50, 75, 95, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for flag, percentile, _, estimate in rows:
        assert_approx_quantile(
            estimate, groups.get_group(flag).to_numpy(), percentile / 100, 0.001
        )


def test_distinct_counts(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, demand_sql.EXACT_DISTINCT_ACTIVITY).to_pylist()
    )
    for actual, expected in zip(
        collect_tuples(demand.approx_distinct_activity(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_price_quartiles(spark, data_dir):
    line_items = run_sql(
        data_dir,
        "SELECT sku_id, net_unit_price FROM line_items WHERE net_unit_price IS NOT NULL",
    )
    prices = {
        sku: group.to_numpy()
        for sku, group in line_items.to_pandas().groupby("sku_id").net_unit_price
    }
    rows = collect_tuples(demand.approx_sku_price_quartiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (sku, len(values)) for sku, values in prices.items()
    }
    for sku, _, *summary in rows:
        assert_five_number_summary(summary, prices[sku])


def test_feature_profile(spark, data_dir):
    splits = (
        run_sql(data_dir, datasets_sql.FORECAST_DATASET_BUILD)
        .to_pandas()
        .groupby("split")
    )
    rows = collect_tuples(datasets.approx_feature_profile(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (split, feature) for split in splits.groups for feature in NUMERIC_INPUTS
    }
    for split, feature, count, mean, *summary in rows:
        values = splits.get_group(split)[feature].to_numpy()
        assert (count, mean) == pytest.approx((len(values), values.mean()))
        assert_five_number_summary(summary, values)


def test_sketches_handle_heavily_skewed_sku(spark):
    lines_df = spark.range(1_000_000, numPartitions=64).selectExpr(
        "'A' AS sku_id",
        "string(id) AS invoice_num",
        "date_add(DATE '2025-01-01', int(id % 90)) AS invoice_date",
        "CAST(id AS DECIMAL(18, 4)) AS net_unit_price",
    )
    assert list(
        map(float, estimate_price_quartiles(lines_df).first()[3:6])
    ) == pytest.approx([250e3, 500e3, 750e3], abs=10e3)
    assert estimate_distinct_activity(lines_df).where("grain = 'all'").first()[
        2:
    ] == pytest.approx((1e6, 1, 1e6), rel=0.05)
