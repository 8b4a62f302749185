"""Tests that training and scoring prune columns and avoid recomputing large results. All sales data is synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from shelfcast.functions.sql_text import with_columns
from shelfcast.models import boosting, forecasts
from shelfcast.models.trees import TreeEnsemble
from shelfcast.plans import boosted, inputs
from shelfcast.schemas import COMPETITOR_PRICES, HOLIDAYS, TARGET, WEATHER, WEEKLY
from tests.building import make_df, make_weekly_rows, collect_tuples
from tests.test_boosting_at_scale import create_sales_df
from tests.test_boosting_costs import SINGLE_STUMP_SETTINGS
from tests.test_query_shapes import count_nodes, scanned_columns


class FitStarted(Exception):
    """Raised to abort a query as soon as its training DataFrame is available."""


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("sales"))
    rows = [
        row
        for sku in range(8)
        for row in make_weekly_rows(
            f"S{sku}", [sku + week * 7 % 11 for week in range(40)]
        )
    ]
    make_df(spark, WEEKLY.schema, rows).write.parquet(
        inputs.get_table_path(folder, WEEKLY)
    )
    return folder


@pytest.fixture
def read_for_targets(spark, data_dir, monkeypatch, capsys):
    """Return a function that reports which stored columns are scanned to read a query's training targets."""

    def abort_fit(train_df: DataFrame, _) -> None:
        raise FitStarted(train_df)

    def get_scanned_columns(query) -> set[str]:
        monkeypatch.setattr(boosting, "learn_sku_categories", abort_fit)
        with pytest.raises(FitStarted) as exc_info:
            query(spark, data_dir)
        exc_info.value.args[0].select(TARGET).explain("formatted")
        return scanned_columns(capsys.readouterr().out)

    return get_scanned_columns


@pytest.fixture
def counted_forecast(spark):
    """Return a constant forecast column and an accumulator that counts its per-row evaluations."""
    call_count = spark.sparkContext.accumulator(0)
    return udf(lambda _: call_count.add(1) or 1.0, "double")("lag_1"), call_count


def test_next_week_forecast_prunes_training_columns(read_for_targets):
    assert read_for_targets(boosted.boosted_next_week_forecast) == {TARGET}


def test_binning_uses_one_scan_one_shuffle_and_no_sort(
    spark, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sales_df = create_sales_df(spark)
    original_map_in_arrow = type(sales_df).mapInArrow
    monkeypatch.setattr(
        type(sales_df),
        "mapInArrow",
        lambda *args: args[0].explain("formatted") or original_map_in_arrow(*args),
    )
    boosting.fit_rounds(sales_df, 1, SINGLE_STUMP_SETTINGS)
    plan = capsys.readouterr().out
    # The second Exchange node is for the SKU category table.
    assert [count_nodes(plan, name) for name in ("Range", "Exchange", "Sort")] == [
        1,
        2,
        0,
    ]


def test_model_release_prunes_columns_when_reading_folds(read_for_targets):
    assert read_for_targets(boosted.tuned_model_release) == {TARGET, "fold"}


def test_fit_binned_rejects_mismatched_max_bins(spark):
    with pytest.raises(ValueError, match="max_bins"):
        boosting.fit_binned(
            boosting.BinnedRows(create_sales_df(spark), None, SINGLE_STUMP_SETTINGS),
            replace(SINGLE_STUMP_SETTINGS, max_bins=16),
        )


def test_unseen_sku_scoring_prunes_training_columns(read_for_targets):
    assert read_for_targets(boosted.boosted_unseen_sku_scoring) == {
        TARGET,
        "week_start",
    }


def test_prediction_interval_fit_prunes_training_columns(read_for_targets):
    assert read_for_targets(boosted.learned_prediction_intervals) == {
        TARGET,
        "is_recent",
    }


def test_walk_forward_prunes_columns_when_reading_folds(read_for_targets):
    assert read_for_targets(boosted.boosted_walk_forward) == {TARGET, "fold"}


def test_fit_with_external_features_prunes_training_columns(
    spark, data_dir, read_for_targets
):
    for spec in (HOLIDAYS, WEATHER, COMPETITOR_PRICES):
        make_df(spark, spec.schema, []).write.parquet(
            inputs.get_table_path(data_dir, spec)
        )
    assert read_for_targets(boosted.boosted_external_features) == {TARGET, "split"}


def test_both_promotion_scenarios_share_one_join(spark, capsys):
    sales_df = with_columns(
        create_sales_df(spark), **{TARGET: "10 * least(promo_flag_week, 1) + id % 9"}
    )
    model = boosting.fit_rounds(
        sales_df, 1, replace(SINGLE_STUMP_SETTINGS, max_leaves=4, feature_fraction=1)
    )
    scenarios_df = forecasts.forecast_promotion_scenarios(model, sales_df)
    scenarios_df.explain("formatted")
    assert count_nodes(capsys.readouterr().out, r"\w+Join") == 1
    for column, flag, discount in (
        ("regular_prediction", "0", "0D"),
        ("promo_prediction", "1", "35D"),
    ):
        expected_df = model.predict(
            with_columns(sales_df, promo_flag_week=flag, avg_discount_pct=discount),
            column,
        )
        assert collect_tuples(scenarios_df, "week_start", column) == collect_tuples(
            expected_df, "week_start", column
        )
