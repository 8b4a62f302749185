"""Tests that boosting stays efficient and correct over many rounds and rows. All sales data is synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from shelfcast.functions.sql_text import with_columns
from shelfcast.models import boosting, trees
from shelfcast.models.blocks import BLOCK_ROWS
from shelfcast.models.boosting import BoostingSettings, fit, fit_rounds
from shelfcast.models.encoding import learn_bin_edges
from shelfcast.models.trees import TreeLearner
from shelfcast.schemas import NUMERIC_INPUTS, TARGET
from tests.building import collect_tuples

SINGLE_TREE_SETTINGS = BoostingSettings(
    max_rounds=1, learning_rate=1.0, feature_fraction=1, row_fraction=1.0
)


def create_sales_df(spark, n_rows: int = 3000):
    feature_exprs = {
        name: f"double(pmod(hash(id, '{name}'), 20))" for name in NUMERIC_INPUTS
    }
    df = with_columns(
        spark.range(n_rows),
        sku_id="'S' || id % 9",
        week_start="DATE '2000-01-03' + int(id)",
        **feature_exprs,
    )
    return with_columns(
        df, **{TARGET: "lag_1 * lag_2 + 9 * sin(month) + id % 9 + hash(id) / 1e8"}
    )


@pytest.fixture
def no_hidden_rows(monkeypatch):
    monkeypatch.setattr(boosting, "HIDDEN_SKU_EVERY", 2**62)


def test_each_pass_runs_one_job_per_tree_level(spark, monkeypatch):
    sc = spark.sparkContext
    original_fit = TreeLearner.fit

    def fit_in_job_group(*args):
        sc.setLocalProperty("spark.jobGroup.id", "passes")
        try:
            return original_fit(*args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    monkeypatch.setattr(TreeLearner, "fit", fit_in_job_group)
    fit_rounds(create_sales_df(spark), 10)
    assert len(sc.statusTracker().getJobIdsForGroup("passes")) == 2 * 5


def test_model_is_independent_of_task_count(spark, monkeypatch):
    df = create_sales_df(spark)
    single_task_model = fit_rounds(df, 6)
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 400)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(trees, "FAN_IN", 3)
    assert collect_tuples(
        fit_rounds(df.repartition(3), 6).predict(df)
    ) == collect_tuples(single_task_model.predict(df))


def test_single_tree_without_sampling_matches_mllib(spark, no_hidden_rows):
    df = with_columns(create_sales_df(spark), sku_id="'S'")
    features_df = VectorAssembler(
        inputCols=list(NUMERIC_INPUTS), outputCol="features"
    ).transform(df)
    mllib_model = DecisionTreeRegressor(
        labelCol=TARGET, maxDepth=5, minInstancesPerNode=20
    ).fit(features_df)
    predictions_df = fit_rounds(df, 1, SINGLE_TREE_SETTINGS).predict(
        mllib_model.transform(features_df), "ours"
    )
    assert predictions_df.selectExpr("max(abs(ours - prediction))").first()[0] < 1e-6


def test_sums_do_not_overflow_with_full_blocks_and_large_outlier(spark, no_hidden_rows):
    overrides = {
        "sku_id": "'S'",
        "lag_1": "IF(id = 0, 2, id % 2)",
        TARGET: "IF(id = 0, -1e6, 100 * (id % 2))",
    }
    df = with_columns(
        create_sales_df(spark, 2 * BLOCK_ROWS + 7).coalesce(1), **overrides
    )
    model = fit_rounds(df, 1, replace(SINGLE_TREE_SETTINGS, min_leaf_rows=1))
    assert (
        model.predict(df).selectExpr(f"max(abs(prediction - {TARGET}))").first()[0]
        < 1e-4
    )


def test_skewed_values_do_not_waste_bins(spark):
    df = with_columns(
        spark.range(100),
        even="id - 50",
        mostly_zero="greatest(id - 89, 0)",
        flag="id % 2",
        constant="7",
    )
    edges = learn_bin_edges(df, ["even", "mostly_zero", "flag", "constant"], 4)
    assert edges == [[-25.5, -0.5, 24.5], [0.5, 1.5, 2.5], [0.5], []]


@pytest.mark.parametrize(
    ("column", "value"), [("lag_4", "'NaN'"), (TARGET, "'Infinity'"), (TARGET, "NULL")]
)
def test_fit_rejects_non_finite_training_values(spark, column, value):
    with pytest.raises(ValueError, match=f"{column} .* finite"):
        fit(
            with_columns(
                create_sales_df(spark),
                **{column: f"IF(id = 5, double({value}), {column})"},
            )
        )


def test_fit_retains_one_checkpoint_and_cleans_up_on_completion(
    spark, tmp_path, monkeypatch
):
    def count_cached_rdds() -> int:
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    def fit_and_record_usage(*args):
        usage_per_pass.append(
            (len(list(tmp_path.iterdir())), count_cached_rdds() - cached_before)
        )
        return original_fit(*args)

    usage_per_pass = []
    cached_before = count_cached_rdds()
    original_fit = TreeLearner.fit
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(boosting, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(TreeLearner, "fit", fit_and_record_usage)
    fit_rounds(
        create_sales_df(spark), 7, BoostingSettings(max_leaves=2, rate_per_pass=0)
    )
    assert len(usage_per_pass) == 7 and all(
        n_checkpoints == 1 and n_cached <= 2
        for n_checkpoints, n_cached in usage_per_pass
    )
    assert not list(tmp_path.iterdir()) and count_cached_rdds() <= cached_before
