from __future__ import annotations

import math
from fractions import Fraction

import pytest

from shelfcast.jobs.reports import REPORT_TABLES, write_error_report
from shelfcast.operators import errors
from shelfcast.operators.naive import score_naive
from shelfcast.sources.table import Table
from tests.building import make_df, collect_tuples, week_date

SCHEMA = "sku_id string, week_start date, lag_1 double, target_next_week double, avg_discount_pct double"


def create_scored_df(spark, rows):
    extra_columns = (
        "0D AS units_week",
        "2D AS avg_net_price",
        "int(avg_discount_pct > 30) AS promo_flag_week",
    )
    return score_naive(make_df(spark, SCHEMA, rows).selectExpr("*", *extra_columns))


def create_scored_df_from_errors(spark, error_values):
    return create_scored_df(
        spark,
        [
            ("A", week_date(week), 0.0, error, 0.0)
            for week, error in enumerate(error_values)
        ],
    )


def test_error_report_attributes_single_error_to_promotion(spark, tmp_path):
    rows = [
        (f"S{sku}", week_date(week), 12.0, 12.0, 35.0 * (week == 0))
        for sku in range(17)
        for week in range(6)
    ]
    rows[30] = ("S5", week_date(0), 12.0, 6.0, 35.0)

    summary = write_error_report(create_scored_df(spark, rows), tmp_path).first()
    tables = {name: Table(spark, tmp_path / name).read() for name in REPORT_TABLES}

    assert summary == pytest.approx((0.058824, 0.594089, 102, 17, "S5", 1.0), abs=1e-6)
    assert collect_tuples(
        tables["error_by_promotion"], "promo_flag_week", "mean_abs_error"
    ) == [(0, 0), (1, 6 / 17)]
    assert [
        count
        for _, count in collect_tuples(tables["error_histogram"], "bin_no", "n_rows")
    ] == [101, *[0] * 18, 1]
    assert collect_tuples(tables["error_value_counts"]) == [(0, 101), (6, 1)]
    assert collect_tuples(tables["actual_vs_predicted"]) == [
        (6, 12, 1, 12),
        (12, 12, 101, 12),
    ]
    assert collect_tuples(tables["largest_errors"])[0] == (
        1,
        week_date(0),
        "S5",
        6,
        12,
        6,
        2,
        35,
        1,
    )
    assert set(collect_tuples(tables["worst_sku_rows"], "sku_id")) == {("S5",)}
    assert set(collect_tuples(tables["first_sku_rows"], "sku_id")) == {
        ("S0",),
        ("S1",),
        ("S10",),
        ("S11",),
    }


def test_histogram_binning_avoids_floating_point_error_at_edges(spark):
    error_values = [
        math.nextafter(step * 0.035, toward)
        for step in range(1, 21)
        for toward in (0, step * 0.035, 1)
    ] + [0.0]
    expected_bins = [
        min(int(Fraction(error) * 20 / Fraction(max(error_values))), 19)
        for error in error_values
    ]
    bin_counts = collect_tuples(
        errors.error_histogram(create_scored_df_from_errors(spark, error_values)),
        "bin_no",
        "n_rows",
    )
    assert bin_counts == [
        (index + 1, expected_bins.count(index)) for index in range(20)
    ]


def test_histogram_spans_one_unit_when_all_errors_are_equal(spark):
    histogram = collect_tuples(
        errors.error_histogram(create_scored_df_from_errors(spark, [3.0, 3.0]), bins=2)
    )
    assert histogram == [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]


def test_discount_buckets_include_only_upper_bound(spark):
    rows = [
        ("A", week_date(0), 0.0, 1.0, discount)
        for discount in (-0.0001, 0.0, 0.05, 5.0, 5.01, 100.0, 100.5)
    ]
    bucket_counts = collect_tuples(
        errors.error_by_discount(create_scored_df(spark, rows)),
        "edge_set",
        "bucket_no",
        "n_rows",
    )
    assert [count for *_, count in bucket_counts] == [1, 1, 0, 0, 0] + [1, 2, 1, 0, 1]


def test_skus_tied_at_six_decimals_rank_lexicographically_by_id(spark):
    rows = [
        ("9", week_date(0), 0.0, 0.1 + 0.2, 0.0),
        ("10", week_date(0), 0.0, 0.3, 0.0),
        ("8", week_date(0), 0.0, 0.29, 0.0),
    ]
    ranked_df = errors.get_worst_and_best_skus(
        errors.sku_scorecard(create_scored_df(spark, rows)), count=2
    )
    assert collect_tuples(ranked_df, "side", "error_rank", "sku_id") == [
        ("best", 1, "8"),
        ("best", 2, "10"),
        ("worst", 1, "10"),
        ("worst", 2, "9"),
    ]
