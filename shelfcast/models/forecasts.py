"""Prediction intervals and promotion scenario forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.metrics import residual
from shelfcast.functions.sql_text import double, with_columns
from shelfcast.models.boosting import BoostingSettings, DemandModel, fit
from shelfcast.models.encoding import with_sku_category
from shelfcast.operators.features import FOLLOWING_ROW_COUNT, FULL_SERIES_WINDOW
from shelfcast.operators.splits import DEFAULT_SPLIT_CONFIG
from shelfcast.schemas import HISTORY_FEATURES
from shelfcast.session import repartition_by_row_count, materialize_as_parquet

SCENARIO_DISCOUNT_PCT = 35.0


def forecast_promotion_scenarios(
    model: DemandModel, df: DataFrame, discount: float = SCENARIO_DISCOUNT_PCT
) -> DataFrame:
    """Forecast each row with and without a promotion, holding all other features constant."""
    encoded = with_sku_category(df, model.sku_categories)
    regular_inputs = with_columns(
        encoded, promo_flag_week="0", avg_discount_pct=double(0)
    )
    regular_predictions = regular_inputs.withColumn(
        "regular_prediction", model.forecast
    )
    promo_inputs = with_columns(
        regular_predictions, promo_flag_week="1", avg_discount_pct=double(discount)
    )
    predictions = promo_inputs.withColumn("promo_prediction", model.forecast)
    uplift_expr = "promo_prediction - regular_prediction AS extra_units"
    return predictions.selectExpr(
        "sku_id", "week_start", "regular_prediction", "promo_prediction", uplift_expr
    )


def hold_out_recent(
    train: DataFrame, n_rows: int = DEFAULT_SPLIT_CONFIG.test_weeks
) -> tuple[DataFrame, DataFrame]:
    """Split ``train`` into older rows and a holdout of each SKU's last ``n_rows``, capped at half of its rows."""
    series = repartition_by_row_count(train, train.count(), "sku_id")
    flagged = materialize_as_parquet(
        with_columns(
            series,
            is_recent=f"{FOLLOWING_ROW_COUNT} < least({n_rows}, count(*) {FULL_SERIES_WINDOW} DIV 2)",
        )
    )
    return flagged.filter("NOT is_recent").drop("is_recent"), flagged.filter(
        "is_recent"
    ).drop("is_recent")


def _error_scale() -> str:
    """Return SQL for the expected error, up to a constant factor. It grows with the forecast and recent volatility."""
    deviation_sum = " + ".join(f"abs({name} - prediction)" for name in HISTORY_FEATURES)
    return f"(({deviation_sum}) / {len(HISTORY_FEATURES)} + sqrt(abs(prediction) + 1))"


def predict_with_intervals(
    train: DataFrame,
    df: DataFrame,
    settings: BoostingSettings,
    lower: float = 0.1,
    upper: float = 0.9,
) -> DataFrame:
    """Add ``prediction`` and bounds for the ``lower`` and ``upper`` target quantiles, estimated from ``train`` only.

    Uses split conformal prediction with scaled errors (Lei et al., 2018): the model is fitted on older
    training rows, and the most recent ones are used for early stopping and to calibrate the interval width.
    """
    fit_df, calibration_df = hold_out_recent(train)
    model = fit(fit_df, calibration_df, settings).model
    quantiles_expr = (
        f"percentile_approx({residual()} / {_error_scale()}, array({lower}, {upper}))"
    )
    lower_score, upper_score = model.predict(calibration_df).selectExpr(
        quantiles_expr
    ).first()[0] or (0.0, 0.0)
    return with_columns(
        model.predict(df),
        lower_bound=f"prediction + {double(min(lower_score, 0))} * {_error_scale()}",
        upper_bound=f"prediction + {double(max(upper_score, 0))} * {_error_scale()}",
    )
