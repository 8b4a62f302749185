"""Tests for the physical plan properties that queries need to scale on a cluster."""

from __future__ import annotations

import re

import pytest

from shelfcast.plans import baseline, datasets, demand, invoices


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(query) -> str:
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    "query",
    [
        datasets.weekly_features,
        datasets.sku_eligibility,
        baseline.baseline_scored_rows,
        baseline.sku_error_scorecard,
        baseline.baseline_prediction_intervals,
        demand.intermittent_demand_forecast,
        demand.stable_demand_runs,
        demand.seasonal_demand_profile,
    ],
)
def test_per_sku_queries_use_one_shuffle_and_one_sort(plan_of, query):
    plan = plan_of(query)
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Sort")) == (1, 1)


def test_filling_missing_weeks_adds_no_shuffle(plan_of):
    assert count_nodes(plan_of(datasets.calendar_week_features), "Exchange") == 1


def test_unused_features_and_columns_are_pruned(plan_of):
    plan = plan_of(baseline.sku_error_scorecard)
    assert "sum(units_week" not in plan and "promo_flag_week" not in scanned_columns(
        plan
    )


def test_line_items_are_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of(demand.missing_week_gaps)
    assert (
        plan.index("partial_sum")
        < re.search(r"^\(\d+\) Exchange", plan, re.MULTILINE).start()
    )
    assert scanned_columns(plan) == {"invoice_date", "sku_id", "units"}


def test_exports_are_parsed_once_in_the_jvm_without_a_window(plan_of):
    plan = plan_of(invoices.invoice_line_cleaning)
    assert (
        plan.count("x{FEFF}") == 1
        and plan.count("$3-$1-$2") == plan.count("$1-$2-$3") == 1
    )
    assert not re.search("Python|Window|Sort", plan)


def test_filtering_on_validation_results_does_not_repeat_parsing(plan_of):
    plan = plan_of(
        lambda *args: invoices.invoice_file_validation(*args).filter(
            "status < 'b' OR detail_rows > 9"
        )
    )
    assert plan.count("x{FEFF}") == 1


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThan(price,0" in plan_of(demand.competitor_price_features)


def test_top_n_query_avoids_global_sort(plan_of):
    assert (
        count_nodes(plan_of(baseline.largest_forecast_errors), "TakeOrderedAndProject")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        demand.competitor_price_features,
        demand.holiday_weather_features,
        demand.late_line_profile,
        invoices.invoice_duplicate_lines,
        invoices.table_constraint_check,
        invoices.staging_reconciliation,
    ],
)
def test_skew_prone_queries_avoid_windows_cross_joins_and_single_partitions(
    plan_of, query
):
    assert not re.search("Window|Cartesian|NestedLoop|SinglePartition", plan_of(query))
