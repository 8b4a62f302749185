from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.jobs.datasets import build_datasets
from shelfcast.operators.features import with_features
from shelfcast.operators.splits import (
    SplitRules,
    compute_sku_eligibility,
    split_into_folds,
    split_per_sku,
)
from shelfcast.schemas import DATASET_COLUMNS, HISTORY_FEATURES, TARGET, WEEKLY
from tests.building import make_df, make_weekly_rows, collect_tuples, week_date

INCREASING_UNITS = range(1, 24)
PANEL = (
    make_weekly_rows("A", INCREASING_UNITS)
    + make_weekly_rows("B", [6] * 22)
    + make_weekly_rows("C", [1] * 7)
    + make_weekly_rows("D", INCREASING_UNITS, step=2)
)


@pytest.fixture
def panel(spark):
    return make_df(spark, WEEKLY.schema, PANEL)


def test_sku_eligibility_requires_23_rows_excluding_gaps(panel):
    assert collect_tuples(compute_sku_eligibility(panel)) == [
        ("A", 23, 14, "eligible", date(2025, 4, 21), date(2025, 4, 28)),
        ("B", 22, 13, "too_few_trainable", None, None),
        ("C", 7, 0, "short_history", None, None),
        ("D", 23, 14, "eligible", date(2025, 8, 4), date(2025, 8, 18)),
    ]
    first_rows = collect_tuples(
        split_per_sku(panel), "units_week", "sku_id", *HISTORY_FEATURES, TARGET
    )[:2]
    assert first_rows == [(9, sku, 8, 7, 5, 6.5, 4.5, 10) for sku in "AD"]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("aA 0", max_size=2),
        st.lists(st.integers(-9, 99), max_size=14),
        min_size=3,
        max_size=8,
    )
)
def test_history_features_use_only_prior_rows_of_same_sku(spark, histories):
    rows = [
        row
        for sku, units in histories.items()
        for row in make_weekly_rows(sku, units, step=len(sku) + 1)
    ]
    expected = [
        (
            *(units[index - lag] if index >= lag else None for lag in (1, 2, 4)),
            *(
                sum(units[index - window : index]) / window if index >= window else None
                for window in (4, 8)
            ),
            units[index + 1] if index + 1 < len(units) else None,
        )
        for _, units in sorted(histories.items())
        for index in range(len(units))
    ]
    features_df = with_features(make_df(spark, WEEKLY.schema, reversed(rows)))
    assert [
        row[2:]
        for row in collect_tuples(
            features_df, "sku_id", "week_start", *HISTORY_FEATURES, TARGET
        )
    ] == expected


def test_null_price_row_is_dropped_but_still_used_for_lags_and_targets(spark):
    rows = make_weekly_rows("A", range(1, 25))
    rows[20] = (week_date(20), "A", 21.0, None, 0.0, 0)
    dataset = split_per_sku(make_df(spark, WEEKLY.schema, rows))
    assert collect_tuples(
        dataset.filter("split = 'test'"), "lag_1", "units_week", TARGET
    ) == [(units - 1, units, units + 1) for units in (17, 18, 19, 20, 22, 23)]


def test_calendar_features_at_year_boundary(spark):
    rows = [
        (monday, "A", 1.0, None, None, 0)
        for monday in (date(2025, 12, 29), date(2026, 12, 28))
    ]
    assert collect_tuples(
        with_features(make_df(spark, WEEKLY.schema, rows)), "month", "weekofyear"
    ) == [(12, 1), (12, 53)]


def test_folds_are_numbered_backward_from_latest_target_week(spark):
    folds_df = split_into_folds(
        make_df(spark, WEEKLY.schema, make_weekly_rows("A", INCREASING_UNITS))
    )
    assert [fold for _, fold in collect_tuples(folds_df, "target_week", "fold")] == [
        3
    ] * 2 + [2] * 6 + [1] * 6


def test_build_datasets_reports_stage_counts_and_overwrites_output(
    spark, warehouse, panel
):
    stages = build_datasets(panel, warehouse.datasets)
    assert [(stage.stage, stage.n_rows, stage.n_skus) for stage in stages] == [
        ("loaded", 75, 4),
        ("enough_history", 68, 3),
        ("trainable", 41, 3),
        ("eligible", 28, 2),
        ("train", 16, 2),
        ("test", 12, 2),
    ]
    assert (stages[-1].first_week, stages[-1].last_week) == (
        date(2025, 4, 28),
        date(2025, 10, 27),
    )

    build_datasets(panel, warehouse.datasets, SplitRules(min_weeks=8, test_weeks=2))
    train_df, test_df = (
        spark.read.parquet(warehouse.datasets.location(split))
        for split in ("train", "test")
    )
    assert (train_df.count(), test_df.count()) == (35, 6)
    assert train_df.columns == test_df.columns == list(DATASET_COLUMNS)


def test_datasets_are_empty_without_eligible_skus(warehouse, panel):
    build_datasets(panel, warehouse.datasets, SplitRules(min_weeks=20))
    assert all(dataset.isEmpty() for dataset in warehouse.datasets.train_and_test())


def test_split_config_rejects_zero_test_weeks():
    with pytest.raises(ValueError):
        SplitRules(test_weeks=0)
