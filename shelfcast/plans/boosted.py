"""The boosted model: training it, forecasting with it and putting it to the test.

Every query fits on all its train rows and goes on until the validation error has stopped falling.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfcast.functions.metrics import rmse
from shelfcast.functions.sql_text import create_empty_df
from shelfcast.jobs.chains import retrain
from shelfcast.jobs.reports import write_error_report
from shelfcast.jobs.training import (
    publish_model_forecast,
    score_test_rows,
    train_model,
    tune_and_release,
)
from shelfcast.models import forecasts, validation
from shelfcast.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    TooLittleHistory,
    fit,
)
from shelfcast.models.encoding import with_known_sku
from shelfcast.models.store import ModelStore
from shelfcast.operators import errors, splits
from shelfcast.operators.external import EXTERNAL_INPUTS
from shelfcast.operators.features import latest_features, filter_scorable_rows
from shelfcast.operators.naive import BASELINE_RULE, score_naive
from shelfcast.operators.splits import TEST, TRAIN
from shelfcast.plans import inputs
from shelfcast.plans.datasets import save_default_datasets
from shelfcast.plans.demand import with_competitor_prices, with_holidays_and_weather
from shelfcast.schemas import EXPORTS, LINE_ITEMS, NUMERIC_INPUTS, TARGET
from shelfcast.session import create_scratch_folder, materialize_as_parquet
from shelfcast.sources.table import Table

log = logging.getLogger(__name__)

Query = Callable[..., DataFrame]

ROW_KEY_SCHEMA = "sku_id string, week_start date"
_COMPARISON_SCHEMA = """n_rows long, baseline_mae double, baseline_rmse double, model_mae double, model_rmse double,
    model_wins boolean"""
_SIZES_AND_BASELINE_SCHEMA = "n_train long, n_test long, baseline_rmse double"
_TRIAL_SETTINGS_SCHEMA = (
    "max_leaves int, learning_rate double, min_leaf_rows int, feature_fraction double"
)


def empty_if_untrainable(columns: str) -> Callable[[Query], Query]:
    """Make a query answer with these columns and no rows, like any other, when no SKU has enough history."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, *arguments, **options) -> DataFrame:
            try:
                return query(spark, *arguments, **options)
            except TooLittleHistory as reason:
                log.warning("%s has no result: %s", query.__name__, reason)
                return create_empty_df(spark, StructType.fromDDL(columns))

        return guarded

    return decorate


def _split_train_test(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    return splits.filter_split(dataset, TRAIN), splits.filter_split(dataset, TEST)


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return save_default_datasets(spark, data_dir).train_and_test()


def _build_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_as_parquet(
        splits.split_into_folds(inputs.weekly(spark, data_dir))
    )


def _predict_test_rows(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> DataFrame:
    train, test = _load_train_test(spark, data_dir)
    return fit(train, test, settings).model.predict(test)


def train_and_save_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> ModelStore:
    """Train on the default split of the stored weekly table and save the model."""
    train, test = _load_train_test(spark, data_dir)
    store = ModelStore(spark, create_scratch_folder(spark))
    store.save(fit(train, test, settings).model)
    return store


@empty_if_untrainable(
    f"{ROW_KEY_SCHEMA}, {TARGET} double, prediction double, best_round int"
)
def boosted_model_training(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The test rows as scored by a model that was trained from the saved datasets and then saved."""
    run = train_model(
        save_default_datasets(spark, data_dir),
        ModelStore(spark, create_scratch_folder(spark)),
        settings,
    )
    best_round = lit(run.best_round).alias("best_round")
    return run.scored_test_rows.select(
        "sku_id", "week_start", TARGET, "prediction", best_round
    )


@empty_if_untrainable(
    f"{ROW_KEY_SCHEMA}, {TARGET} double, baseline_prediction double, prediction double"
)
def invoices_to_boosted_forecast(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Both forecasts of the test rows after loading the new exports and retraining from end to end."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, LINE_ITEMS)
    store = ModelStore(spark, f"{warehouse.folder}/model")
    run = retrain(
        warehouse, inputs.get_table_path(data_dir, EXPORTS), store, settings=settings
    )
    baseline = col(BASELINE_RULE).alias("baseline_prediction")
    return run.scored_test_rows.select(
        "sku_id", "week_start", TARGET, baseline, "prediction"
    )


@empty_if_untrainable(
    "round_no int, train_rmse double, valid_rmse double, is_best boolean, baseline_rmse double"
)
def boosted_learning_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and validation error after each tree, beside the baseline's."""
    train, test = _load_train_test(spark, data_dir)
    curve = fit(train, test, settings).curve.as_rows(spark)
    return curve.withColumn(
        "baseline_rmse", test.selectExpr(rmse(BASELINE_RULE)).scalar()
    )


@empty_if_untrainable(
    f"{ROW_KEY_SCHEMA}, forecast_week date, known_sku boolean, roll_mean_8 double, prediction double"
)
def boosted_next_week_forecast(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The forecast table that the saved model gives for the week after each SKU's latest row."""
    store = train_and_save_model(spark, data_dir, settings)
    return publish_model_forecast(
        inputs.weekly(spark, data_dir),
        store,
        Table(spark, create_scratch_folder(spark)),
    )


@empty_if_untrainable(
    f"{ROW_KEY_SCHEMA}, known_sku boolean, {TARGET} double, lag_1 double, prediction double"
)
def boosted_unseen_sku_scoring(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecasts for all rows after one cutoff date, those of SKUs that are new since then included."""
    rows, _ = splits.split_at_cutoff(inputs.weekly(spark, data_dir))
    train, test = _split_train_test(rows)
    model = fit(train, None, settings).model
    predicted = with_known_sku(
        model.predict(test), model.sku_categories.table.select("sku_id")
    )
    return predicted.select(
        "sku_id", "week_start", "known_sku", TARGET, "lag_1", "prediction"
    )


@empty_if_untrainable(f"sku_id string, {_COMPARISON_SCHEMA}, error_rank long")
def boosted_vs_baseline_by_sku(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For which SKUs the model beats the baseline."""
    return validation.compare_by_sku(_predict_test_rows(spark, data_dir, settings))


@empty_if_untrainable(f"segment string, {_COMPARISON_SCHEMA}")
def boosted_vs_baseline_by_promo(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Whether the model beats the baseline overall, in promotion weeks and in other weeks."""
    return validation.compare_by_promotion(
        _predict_test_rows(spark, data_dir, settings)
    )


@empty_if_untrainable("feature string, importance double, importance_rank int")
def boosted_feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Which inputs the model relies on."""
    return train_and_save_model(spark, data_dir, settings).feature_importance()


@empty_if_untrainable(
    f"fold int, {_SIZES_AND_BASELINE_SCHEMA}, model_mae double, model_rmse double"
)
def boosted_walk_forward(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The error in the three newest folds when the model is retrained before each."""
    return validation.walk_forward(_build_folds(spark, data_dir), settings)


@empty_if_untrainable(
    f"trial_no int, {_TRIAL_SETTINGS_SCHEMA}, n_valid long, baseline_rmse double, cv_rmse double, is_best boolean"
)
def boosted_hyperparameter_search(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Several settings compared on the second and third newest folds."""
    return validation.search_settings(_build_folds(spark, data_dir), settings).drop(
        "rounds"
    )


@empty_if_untrainable(
    f"variant string, n_inputs int, {_SIZES_AND_BASELINE_SCHEMA}, mae double, rmse double"
)
def boosted_external_features(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The test error with and without holidays, weather and competitor prices."""
    dataset = splits.split_per_sku(inputs.weekly(spark, data_dir))
    enriched = materialize_as_parquet(
        with_competitor_prices(with_holidays_and_weather(dataset, data_dir), data_dir)
    )
    train, test = validation.fill_with_train_means(
        *_split_train_test(enriched), EXTERNAL_INPUTS
    )
    variants = {"base": NUMERIC_INPUTS, "external": (*NUMERIC_INPUTS, *EXTERNAL_INPUTS)}
    return validation.compare_inputs(train, test, variants, settings)


@empty_if_untrainable(
    f"{ROW_KEY_SCHEMA}, {TARGET} double, lower_bound double, prediction double, upper_bound double, covered boolean"
)
def learned_prediction_intervals(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The model's forecast of each test row inside an 80 percent interval."""
    bounded = forecasts.predict_with_intervals(
        *_load_train_test(spark, data_dir), settings
    )
    covered = (
        col(TARGET).between(col("lower_bound"), col("upper_bound")).alias("covered")
    )
    return bounded.select(
        "sku_id",
        "week_start",
        TARGET,
        "lower_bound",
        "prediction",
        "upper_bound",
        covered,
    )


@empty_if_untrainable(
    f"{ROW_KEY_SCHEMA}, regular_prediction double, promo_prediction double, extra_units double"
)
def promo_scenario_forecast(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The extra units that a promotion running now would bring each SKU next week."""
    model = fit(*_load_train_test(spark, data_dir), settings).model
    return forecasts.forecast_promotion_scenarios(
        model, filter_scorable_rows(latest_features(inputs.weekly(spark, data_dir)))
    )


@empty_if_untrainable(
    f"{ROW_KEY_SCHEMA}, {TARGET} double, lag_1 double, prediction double, n_train long, {_TRIAL_SETTINGS_SCHEMA}, released boolean"
)
def tuned_model_release(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The newest fold as scored by a tuned and retrained model, and whether that earned the model its release."""
    folder = create_scratch_folder(spark)
    in_use = ModelStore(spark, f"{folder}/model")
    decision, scored = tune_and_release(
        inputs.weekly(spark, data_dir), in_use, folder, base=settings
    )
    facts = (
        lit(decision[name]).alias(name)
        for name in (*validation.TUNED_SETTINGS, "released")
    )
    n_train = lit(decision["n_train"]).cast("long").alias("n_train")
    return scored.select(
        "sku_id", "week_start", TARGET, "lag_1", "prediction", n_train, *facts
    )


def boosted_error_analysis_report(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The saved model's error by section, from a run that also writes all its report tables."""
    datasets = save_default_datasets(spark, data_dir)
    store = ModelStore(spark, create_scratch_folder(spark))
    try:
        train_model(datasets, store, settings)
    except TooLittleHistory:
        return errors.compute_error_by_section(score_naive(datasets.read().limit(0)))
    scored = score_test_rows(datasets, store)
    write_error_report(scored, create_scratch_folder(spark))
    return errors.compute_error_by_section(scored)
