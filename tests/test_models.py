"""Tests for the boosted model on a small synthetic panel with a known signal."""

from __future__ import annotations

import math
from dataclasses import replace
from random import Random

import pytest

from shelfcast.functions.metrics import rmse
from shelfcast.functions.sql_text import with_columns
from shelfcast.models import boosting
from shelfcast.models.boosting import BoostingSettings, LearningCurve, fit, fit_rounds
from shelfcast.models.encoding import learn_sku_categories
from shelfcast.models.forecasts import forecast_promotion_scenarios
from shelfcast.models.trees import TreeLearner
from shelfcast.operators.splits import filter_split, split_into_folds, split_per_sku
from shelfcast.schemas import TARGET, WEEKLY
from shelfcast.session import materialize
from shelfcast.sources.table import Table
from tests.building import make_df, collect_tuples, week_date

SMALL_ENSEMBLE_SETTINGS = BoostingSettings(
    max_rounds=4, learning_rate=0.8, min_leaf_rows=5
)
STUMP_SETTINGS = BoostingSettings(
    max_rounds=3, max_leaves=2, min_leaf_rows=1, feature_fraction=1, row_fraction=1.0
)
PROMOTION_UNITS = 30


@pytest.fixture(scope="module")
def weekly(spark):
    """Return weekly sales with a per-SKU baseline and an uplift in the week after each promotion."""
    rng, rows = Random(7), []
    for sku in range(12):
        promo_flag = 0
        for week in range(60):
            units = 10.0 * (sku % 4) + PROMOTION_UNITS * promo_flag + rng.gauss(0, 1)
            promo_flag = int(rng.random() < 0.3)
            rows.append(
                (week_date(week), f"S{sku}", units, 2.0, 35.0 * promo_flag, promo_flag)
            )
    return make_df(spark, WEEKLY.schema, rows)


@pytest.fixture(scope="module")
def splits(weekly):
    dataset = materialize(split_per_sku(weekly))
    return filter_split(dataset, "train"), filter_split(dataset, "test")


@pytest.fixture(scope="module")
def model(splits):
    return fit(splits[0], None, SMALL_ENSEMBLE_SETTINGS).model


@pytest.fixture(scope="module")
def grid(splits):
    """Return a four-row feature grid whose target is ``10 * lag_1 + lag_2``."""
    cells_df = splits[0].limit(1).selectExpr("*", "explode(sequence(0, 3)) AS cell")
    return with_columns(
        with_columns(cells_df, lag_1="cell DIV 2", lag_2="cell % 2"),
        target_next_week="10D * lag_1 + lag_2",
    )


def compute_rmse(model, df) -> float:
    return model.predict(df).selectExpr(rmse()).first()[0]


def test_model_beats_naive_baseline_and_recovers_promotion_uplift(model, splits):
    _, test_df = splits
    assert (
        compute_rmse(model, test_df) < test_df.selectExpr(rmse("lag_1")).first()[0] / 5
    )
    uplift = (
        forecast_promotion_scenarios(model, test_df)
        .selectExpr("avg(extra_units)")
        .first()[0]
    )
    assert uplift == pytest.approx(PROMOTION_UNITS, abs=2)


def test_unseen_skus_share_one_category_and_are_not_dropped(model, splits):
    first, second = (
        collect_tuples(
            model.predict(with_columns(splits[1], sku_id=sku_expr)), "prediction"
        )
        for sku_expr in ("'new'", "''")
    )
    assert (
        first == second
        and len(first) == 72
        and all(math.isfinite(value) for (value,) in first)
    )


def test_top_skus_get_own_category_and_others_are_bucketed_by_demand(spark):
    train_df = make_df(
        spark,
        f"sku_id string, {TARGET} double",
        [(sku, float(units)) for units, sku in enumerate("FEDCBA")],
    )
    assert collect_tuples(learn_sku_categories(train_df, 4).table) == list(
        zip("ABCDEF", (1, 2, 4, 4, 3, 3), strict=True)
    )
    assert collect_tuples(learn_sku_categories(train_df, 9).table) == list(
        zip("ABCDEF", range(1, 7), strict=True)
    )


def test_model_distinguishes_long_tail_skus_when_skus_exceed_max_bins(grid):
    train_df = with_columns(grid.limit(1), number="explode(sequence(0, 1599))")
    sku_signal_exprs = {
        "sku_id": "'S' || number % 40",
        "week_start": "week_start + number",
        TARGET: "number % 40D",
    }
    train_df = materialize(with_columns(train_df, **sku_signal_exprs))
    model = fit(train_df, None, replace(SMALL_ENSEMBLE_SETTINGS, max_bins=16)).model
    test_df = with_columns(
        grid.limit(1), sku_id="explode(array('S1', 'S25', 'unseen'))"
    )
    low, high, unseen = (
        value
        for _, value in collect_tuples(model.predict(test_df), "sku_id", "prediction")
    )
    assert (low, high, unseen) == (
        pytest.approx(1, abs=2),
        pytest.approx(25, abs=2),
        pytest.approx(19.5, abs=4),
    )


def test_learning_curve_matches_model_rmse_at_each_round(splits, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 3)
    train_df, test_df = splits
    curve = fit(train_df, test_df, SMALL_ENSEMBLE_SETTINGS).curve
    models = [
        fit_rounds(train_df, n_rounds, SMALL_ENSEMBLE_SETTINGS)
        for n_rounds in range(1, 5)
    ]
    assert [compute_rmse(model, test_df) for model in models] == pytest.approx(
        curve.valid_rmse
    )
    assert [compute_rmse(model, train_df) for model in models] == pytest.approx(
        curve.train_rmse
    )


@pytest.mark.parametrize(
    ("rate_per_pass", "left"),
    [(0, [0.95, 0.95**2, 0.95**3]), (0.1, [0.95, 0.9, 0.9 * 0.95])],
)
def test_each_tree_shrinks_residual_by_learning_rate(grid, rate_per_pass, left):
    df = with_columns(grid, target_next_week="2D * lag_2")
    assert fit(
        df, df, replace(STUMP_SETTINGS, rate_per_pass=rate_per_pass)
    ).curve.valid_rmse == pytest.approx(left)


@pytest.mark.parametrize(
    ("errors", "due"),
    [([], 3), ([3, 2, 1], 2), ([1, 1, 1], 0), ([3, 4, 2, 5], 1), ([5, 4, 3, 2], 1)],
)
def test_remaining_rounds_respect_patience_and_max_rounds(errors, due):
    assert (
        LearningCurve(errors, errors).rounds_due(
            BoostingSettings(max_rounds=5, patience=2)
        )
        == due
    )


def test_fit_stops_fifty_rounds_after_best_round_without_refitting(
    spark, splits, monkeypatch
):
    tree_batches, original_fit = [], TreeLearner.fit
    monkeypatch.setattr(
        TreeLearner,
        "fit",
        lambda *args: tree_batches.append(original_fit(*args)) or tree_batches[-1],
    )
    model, curve = fit(
        *splits, BoostingSettings(learning_rate=0.2, rate_per_pass=1.0, min_leaf_rows=1)
    )
    assert (
        sum(map(len, tree_batches))
        == curve.as_rows(spark).count()
        == curve.best_round + 50
    )
    assert compute_rmse(model, splits[1]) == pytest.approx(min(curve.valid_rmse))


def test_early_stopping_uses_training_holdout_without_validation_set(splits):
    curve = fit(
        splits[0],
        None,
        BoostingSettings(patience=3, learning_rate=0.8, min_leaf_rows=1),
    ).curve
    assert 1 < curve.best_round == len(curve.valid_rmse) - 3 < 15
    assert curve.train_rmse[-1] < curve.valid_rmse[-1]


def test_fit_reaches_max_rounds_while_validation_error_improves(splits):
    assert (
        fit(
            *splits, BoostingSettings(max_rounds=7, patience=1, max_leaves=2)
        ).curve.best_round
        == 7
    )


def test_fit_rejects_empty_training_set(splits):
    with pytest.raises(ValueError, match="no rows"):
        fit(splits[0].limit(0))
