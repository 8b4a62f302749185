"""Tests for the built-in model queries: compare rows against DuckDB and evaluate forecasts on held-out weeks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.boosting import BoostingSettings
from shelfcast.operators.errors import DISCOUNT_EDGES, DISCOUNT_LABELS
from shelfcast.plans import (
    baseline_sql,
    boosted,
    boosted_sql,
    datasets_sql,
    streams,
    streams_sql,
)
from shelfcast.schemas import HISTORY_FEATURES, NUMERIC_INPUTS, TARGET
from tests.comparing import run_sql

KEY_COLUMNS = ["sku_id", "week_start"]
TEN_ROUND_SETTINGS = BoostingSettings(max_rounds=10, learning_rate=0.3)
# Each search trial sets its own low learning rate.
SHORT_SEARCH_SETTINGS = BoostingSettings(max_rounds=20)


@pytest.fixture
def run(spark, medium_dir, empty_dir):
    """Return a query runner that also checks that empty input yields an empty result with the same schema."""

    def run_query(
        query, settings: BoostingSettings = TEN_ROUND_SETTINGS
    ) -> pd.DataFrame:
        result_df = query(spark, medium_dir, settings)
        empty_df = query(spark, empty_dir)
        assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()
        result = result_df.toArrow().to_pandas()
        assert np.isfinite(result.select_dtypes("number")).all(axis=None)
        return result

    return run_query


@pytest.fixture(scope="module")
def stated(medium_dir):
    return lambda sql: run_sql(medium_dir, sql).to_pandas()


@pytest.fixture(scope="module")
def train(stated) -> pd.DataFrame:
    return stated(datasets_sql.FORECAST_DATASET_BUILD).query("split == 'train'")


@pytest.fixture(scope="module")
def held_out(stated) -> pd.DataFrame:
    return stated(datasets_sql.FORECAST_DATASET_BUILD).query("split == 'test'")


def rmse(df: pd.DataFrame, prediction_col: str) -> float:
    return np.sqrt(((df[TARGET] - df[prediction_col]) ** 2).mean())


def assert_columns_match(
    actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str]
) -> None:
    sorted_dfs = (
        df[columns].sort_values(columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(*sorted_dfs)


def test_training(run, held_out):
    scored = run(boosted.boosted_model_training)
    assert_columns_match(scored, held_out, [*KEY_COLUMNS, TARGET])
    assert rmse(scored, "prediction") < rmse(held_out, "lag_1")
    assert scored.best_round.nunique() == 1 and scored.best_round[0] >= 1


def test_retraining_from_invoices(run, stated):
    scored = run(boosted.invoices_to_boosted_forecast)
    dataset = stated(boosted_sql.DATASET_AFTER_LOAD)
    expected = dataset.query("split == 'test'").rename(
        columns={"lag_1": "baseline_prediction"}
    )
    assert_columns_match(
        scored, expected, [*KEY_COLUMNS, TARGET, "baseline_prediction"]
    )
    mean_target = dataset.query("split == 'train'")[TARGET].mean()
    assert (scored.prediction - scored[TARGET]).abs().median() < (
        mean_target - scored[TARGET]
    ).abs().median()


def test_learning_curve(run, held_out):
    curve = run(boosted.boosted_learning_curve).set_index("round_no").sort_index()
    assert list(curve.index) == list(range(1, 11))
    assert list(curve.index[curve.is_best]) == [curve.valid_rmse.idxmin()]
    assert list(curve.baseline_rmse) == pytest.approx([rmse(held_out, "lag_1")] * 10)
    assert (
        curve.train_rmse[10] < curve.train_rmse[1]
        and curve.valid_rmse.min() < curve.baseline_rmse[1]
    )


def test_next_week_forecast(run, stated, train):
    forecast = run(boosted.boosted_next_week_forecast)
    assert_columns_match(
        forecast,
        stated(streams_sql.STREAM_LATEST_FEATURES).dropna(),
        [*KEY_COLUMNS, "roll_mean_8"],
    )
    assert (
        forecast.known_sku == forecast.sku_id.isin(train.sku_id)
    ).all() and not forecast.known_sku.all()
    assert (forecast.forecast_week - forecast.week_start == pd.Timedelta(weeks=1)).all()
    assert forecast.prediction.corr(forecast.roll_mean_8) > 0.7


def test_unseen_sku_scoring_with_global_cutoff(run, stated):
    scored = run(boosted.boosted_unseen_sku_scoring)
    encoded = stated(datasets_sql.MODEL_INPUT_ENCODING)
    expected = encoded.assign(known_sku=encoded.sku_code.notna()).query(
        "split == 'test'"
    )
    assert_columns_match(scored, expected, [*KEY_COLUMNS, "known_sku", TARGET, "lag_1"])
    assert rmse(scored, "prediction") < rmse(scored, "lag_1")


def test_baseline_comparison_by_sku(run, stated):
    comparison = run(boosted.boosted_vs_baseline_by_sku)
    column_mapping = {"mae": "baseline_mae", "rmse": "baseline_rmse"}
    scorecard = stated(baseline_sql.SKU_ERROR_SCORECARD).rename(columns=column_mapping)
    assert_columns_match(
        comparison, scorecard, ["sku_id", "n_rows", *column_mapping.values()]
    )
    worst_first = comparison.round({"model_mae": 6}).sort_values(
        ["model_mae", "sku_id"], ascending=[False, True]
    )
    assert list(worst_first.error_rank) == list(range(1, len(comparison) + 1))
    assert (
        comparison.model_wins == (comparison.model_mae < comparison.baseline_mae)
    ).all()
    assert (comparison.model_rmse >= comparison.model_mae).all()
    assert (comparison.model_rmse**2).sum() < (comparison.baseline_rmse**2).sum()


def test_baseline_comparison_by_promotion(run, held_out):
    segments = run(boosted.boosted_vs_baseline_by_promo).set_index("segment")
    by_promo = segments.loc[["regular", "promo"]]
    expected = [
        rmse(group, "lag_1") for _, group in held_out.groupby("promo_flag_week")
    ]
    assert list(by_promo.baseline_rmse) == pytest.approx(expected)
    assert segments.model_mae["all"] == pytest.approx(
        np.average(by_promo.model_mae, weights=by_promo.n_rows)
    )
    assert segments.n_rows["all"] == len(held_out) and segments.model_wins["all"]


def test_feature_importance(run):
    importances = (
        run(boosted.boosted_feature_importance)
        .sort_values("importance_rank")
        .set_index("feature")
        .importance
    )
    assert set(importances.index) == {*NUMERIC_INPUTS, "sku_id"}
    assert (
        importances.is_monotonic_decreasing
        and importances.min() >= 0
        and importances.sum() == pytest.approx(1)
    )
    assert importances[[*HISTORY_FEATURES, "sku_id"]].sum() > 0.5


def test_walk_forward(run, stated):
    folds = run(boosted.boosted_walk_forward)
    expected = (
        stated(baseline_sql.WALK_FORWARD_BASELINE)
        .query("fold <= 3")
        .rename(columns={"rmse": "baseline_rmse"})
    )
    assert_columns_match(
        folds, expected, ["fold", "n_train", "n_test", "baseline_rmse"]
    )
    assert (folds.model_mae <= folds.model_rmse).all() and (
        folds.model_rmse < folds.baseline_rmse
    ).all()


def test_hyperparameter_search(run, stated):
    trials = run(boosted.boosted_hyperparameter_search, SHORT_SEARCH_SETTINGS)
    folds = stated(baseline_sql.WALK_FORWARD_BASELINE).query("fold in (2, 3)")
    assert (
        trials[
            ["max_leaves", "learning_rate", "min_leaf_rows", "feature_fraction"]
        ].nunique()
        > 1
    ).all()
    assert set(trials.n_valid) == {folds.n_test.sum()}
    assert list(trials.baseline_rmse.unique()) == pytest.approx([folds.rmse.mean()])
    assert (
        list(trials.cv_rmse[trials.is_best]) == [trials.cv_rmse.min()]
        and trials.cv_rmse.min() < folds.rmse.mean()
    )


def test_tuned_model_release(run, stated):
    scored = run(boosted.tuned_model_release, SHORT_SEARCH_SETTINGS)
    fold = stated(baseline_sql.WALK_FORWARD_BASELINE).query("fold == 1").iloc[0]
    assert (len(scored), set(scored.n_train)) == (fold.n_test, {fold.n_train})
    assert scored.released.all() and rmse(scored, "prediction") < rmse(
        scored, "lag_1"
    ) == pytest.approx(fold.rmse)


def test_error_report(spark, medium_dir, empty_dir, held_out):
    report = boosted.boosted_error_analysis_report(
        spark, medium_dir, TEN_ROUND_SETTINGS
    ).toPandas()
    sections = {
        name: group.set_index("item") for name, group in report.groupby("section")
    }
    overall = sections["overall"].loc["all"]
    buckets = pd.cut(held_out.avg_discount_pct, DISCOUNT_EDGES["percent"])
    assert (
        overall.rmse < overall.baseline_rmse == pytest.approx(rmse(held_out, "lag_1"))
    )
    assert list(sections["discount"].n_rows[list(DISCOUNT_LABELS)]) == list(
        buckets.value_counts(sort=False)
    )
    for name, column in {
        "sku": "sku_id",
        "week": "week_start",
        "promo": "promo_flag_week",
    }.items():
        assert (
            sections[name].n_rows.to_dict()
            == held_out[column].astype(str).value_counts().to_dict()
        )
        assert np.average(
            sections[name].rmse ** 2, weights=sections[name].n_rows
        ) == pytest.approx(overall.rmse**2)
    assert [
        row.n_rows
        for row in boosted.boosted_error_analysis_report(spark, empty_dir).collect()
    ] == [0] * 6


def test_external_features(run, train, held_out):
    variants = run(boosted.boosted_external_features).sort_values("variant")
    sizes = variants[["variant", "n_inputs", "n_train", "n_test"]].to_numpy().tolist()
    assert sizes == [
        ["base", 11, len(train), len(held_out)],
        ["external", 16, len(train), len(held_out)],
    ]
    assert list(variants.baseline_rmse.unique()) == pytest.approx(
        [rmse(held_out, "lag_1")]
    )
    assert (variants.rmse < variants.baseline_rmse).all()


def test_prediction_intervals(run, train, held_out):
    intervals = run(boosted.learned_prediction_intervals)
    assert_columns_match(intervals, held_out, [*KEY_COLUMNS, TARGET])
    assert intervals.prediction.between(
        intervals.lower_bound, intervals.upper_bound
    ).all()
    assert 0.70 <= intervals.covered.mean() <= 0.92
    assert (intervals.upper_bound - intervals.lower_bound).mean() < np.ptp(
        train[TARGET].quantile([0.1, 0.9])
    )


def test_promotion_scenarios(run, stated):
    scenarios = run(boosted.promo_scenario_forecast)
    assert_columns_match(
        scenarios, stated(streams_sql.STREAM_LATEST_FEATURES).dropna(), KEY_COLUMNS
    )
    assert (
        scenarios.extra_units
        == scenarios.promo_prediction - scenarios.regular_prediction
    ).all()
    assert scenarios.extra_units.sum() > 0


def test_stream_scoring(run, stated, held_out):
    scored = run(streams.stream_model_scoring)
    expected = stated(datasets_sql.WEEKLY_FEATURES).dropna(subset=NUMERIC_INPUTS)
    assert_columns_match(scored, expected, [*KEY_COLUMNS, "lag_1", "roll_mean_8"])
    assert rmse(held_out.merge(scored, on=KEY_COLUMNS), "prediction") < rmse(
        held_out, "lag_1"
    )


@pytest.mark.parametrize(
    "query",
    [
        boosted.boosted_next_week_forecast,
        boosted.boosted_unseen_sku_scoring,
        boosted.boosted_vs_baseline_by_sku,
        boosted.boosted_walk_forward,
        boosted.boosted_external_features,
        boosted.learned_prediction_intervals,
        boosted.promo_scenario_forecast,
    ],
)
def test_edge_case_tables_produce_non_null_finite_results(spark, odd_dir, query):
    result = query(spark, odd_dir, BoostingSettings(max_rounds=1)).toArrow().to_pandas()
    assert (
        len(result)
        and result.notna().all(axis=None)
        and np.isfinite(result.select_dtypes("number")).all(axis=None)
    )
