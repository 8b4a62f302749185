from __future__ import annotations

from datetime import time

import pytest

from shelfcast.operators.audits import profile_lateness, find_sku_variants
from shelfcast.operators.patterns import (
    compute_croston_forecast,
    classify_demand_patterns,
)
from shelfcast.schemas import COMPETITOR_PRICES, LINE_ITEMS, WEEKLY
from tests.building import (
    make_df,
    make_line_item,
    make_weekly_rows,
    collect_tuples,
    week_date,
)


def test_classifies_each_demand_pattern(spark):
    rows = (
        make_weekly_rows("smooth", [5, 6, 5])
        + make_weekly_rows("erratic", [3, 17])
        + make_weekly_rows("intermittent", [4, 0, 4])
        + make_weekly_rows("lumpy", [1, 50], step=4)
        + make_weekly_rows("none", [0, -1])
    )
    patterns = collect_tuples(
        classify_demand_patterns(make_df(spark, WEEKLY.schema, rows)),
        "sku_id",
        "pattern",
    )
    assert len(patterns) == 5 and all(sku == pattern for sku, pattern in patterns)


def test_croston_forecast_matches_hand_computed_values(spark):
    rows = (
        make_weekly_rows("flat", [0.7] * 200)
        + make_weekly_rows("sparse", [0, 10, 0, -1, 20])
        + make_weekly_rows("unsold", [0])
    )
    flat, sparse = collect_tuples(
        compute_croston_forecast(make_df(spark, WEEKLY.schema, rows))
    )
    assert flat == ("flat", 200, week_date(199), 0.7, 1.0, 0.7)
    assert sparse[:3] == ("sparse", 2, week_date(4)) and sparse[3:] == pytest.approx(
        (11, 1.2, 11 / 1.2)
    )


def test_profiles_late_arriving_lines_over_twenty_years(spark):
    on_time_rows = [
        make_line_item(2**60 + 2 * week, day=week_date(week)) for week in range(1_040)
    ]
    late_rows = [
        make_line_item(2**60 + 2 * week + 1, day=week_date(week - 3))
        for week in range(0, 1_040, 10)
    ]
    profile_df = profile_lateness(
        make_df(spark, LINE_ITEMS.schema, on_time_rows + late_rows).repartition(4)
    )
    assert collect_tuples(profile_df, "weeks_late", "n_lines") == [(0, 1_040), (3, 104)]


def test_sku_variants_map_to_most_frequent_spelling(spark):
    skus = ["00ab", "00ab", "AB", "00ab ", "ab0"]
    lines_df = make_df(
        spark,
        LINE_ITEMS.schema,
        [make_line_item(line_id, sku) for line_id, sku in enumerate(skus)],
    )
    assert collect_tuples(find_sku_variants(lines_df)) == [
        ("00ab ", 1, 1, "00ab", 2),
        ("AB", 1, 1, "00ab", 2),
    ]
