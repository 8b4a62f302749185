"""Streaming jobs that extend each SKU's weekly time series using a state table of its most recent rows.

The state table has one row per SKU. Each micro-batch is unioned with the stored rows and processed with
the same window functions as the batch pipeline, which prevents training-serving skew in the features.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.metrics import POOLED_ERRORS
from shelfcast.functions.sql_text import with_columns, named_columns
from shelfcast.models.store import ModelStore
from shelfcast.operators.features import (
    FOLLOWING_ROW_COUNT,
    LOOKBACK_ROWS,
    ROW_NO,
    FULL_SERIES_WINDOW,
    build_input_feature_exprs,
    filter_scorable_rows,
)
from shelfcast.schemas import CALENDAR_FEATURES, HISTORY_FEATURES, WEEKLY
from shelfcast.session import spooled
from shelfcast.sources.table import Table
from shelfcast.streaming import sink

FEATURE_COLUMNS = (
    *WEEKLY.columns,
    "history_weeks",
    *HISTORY_FEATURES,
    *CALENDAR_FEATURES,
)
FORECAST_COLUMNS = ("sku_id", "week_start", "lag_1", "roll_mean_8", "prediction")
ERROR_KEY = ("week_start", "promo_flag_week")
ERROR_COLUMNS = (
    *ERROR_KEY,
    "n_rows",
    "mae",
    "rmse",
    "total_actual",
    "total_prediction",
)


def keep_latest_features(
    weekly: DataFrame, features: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain ``FEATURE_COLUMNS`` for each SKU's latest week. Rows may arrive in any order."""
    return _run_feature_stream(weekly, features, None, every)


def monitor_errors(
    weekly: DataFrame, errors: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ERROR_COLUMNS`` for the baseline forecast. Rows must arrive in week order.

    Each row supplies the actual for the forecast made at the previous row. That forecast repeats the
    value from one row earlier, so the prediction is ``lag_2``.
    """
    errors.create(
        _merge_error_totals(
            _to_error_totals(_with_stream_features(_mark_new_rows(weekly)))
        ).schema
    )

    def upsert_errors(features_df: DataFrame, batch_id: int) -> None:
        sink.upsert_totals(
            errors,
            _to_error_totals(features_df),
            ERROR_KEY,
            _merge_error_totals,
            batch_id,
        )

    return _run_feature_stream(weekly, _get_state_table(errors), upsert_errors, every)


def score_arrivals(
    weekly: DataFrame,
    store: ModelStore,
    forecast_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Append the saved model's forecast for each row with complete features. Rows must arrive in week order."""
    model = store.load()

    def score_batch(features_df: DataFrame, batch_id: int) -> None:
        sink.append_batch(
            forecast_table,
            model.predict(filter_scorable_rows(features_df)).selectExpr(
                *FORECAST_COLUMNS
            ),
            batch_id,
        )

    return _run_feature_stream(
        weekly, _get_state_table(forecast_table), score_batch, every
    )


def _get_state_table(table: Table) -> Table:
    return Table(table.spark, f"{table.folder}/latest_features")


def _run_feature_stream(
    weekly: DataFrame,
    state_table: Table,
    handler: sink.BatchHandler | None,
    every: str | None,
) -> StreamingQuery:
    """Compute features for each micro-batch and pass its rows to ``handler`` before updating the state table."""
    state_table.create(
        _build_state(_with_stream_features(_mark_new_rows(weekly))).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sink.spool_for_lookup(batch_df, state_table) as incoming_df:
            plan = state_table.touched_by(incoming_df.select("sku_id").distinct())
            features_df = _with_stream_features(
                _unpack_state(plan.rows).unionByName(_mark_new_rows(incoming_df))
            )
            with spooled(features_df) if handler else nullcontext(features_df) as df:
                if handler:
                    handler(df.filter("is_new"), batch_id)
                state_table.swap(plan, _build_state(df), batch_id)

    return sink.run_foreach_batch(weekly, state_table, process_batch, every)


def _mark_new_rows(batch_df: DataFrame) -> DataFrame:
    return batch_df.selectExpr(
        *WEEKLY.columns, "true AS is_new", "bigint(0) AS forgotten"
    )


def _unpack_state(state_df: DataFrame) -> DataFrame:
    evicted_count_expr = "history_weeks - array_size(recent_rows) AS forgotten"
    return state_df.selectExpr(
        "inline(recent_rows)", "false AS is_new", evicted_count_expr
    )


def _with_stream_features(df: DataFrame) -> DataFrame:
    history_weeks_expr = f"max(forgotten) {FULL_SERIES_WINDOW} + {ROW_NO}"
    return with_columns(
        df,
        **build_input_feature_exprs(),
        history_weeks=history_weeks_expr,
        later_rows=FOLLOWING_ROW_COUNT,
    )


def _build_state(features_df: DataFrame) -> DataFrame:
    """Return each SKU's latest row, with that row and the preceding ``LOOKBACK_ROWS`` collected in ``recent_rows``."""
    recent_df = features_df.filter(f"later_rows <= {LOOKBACK_ROWS}")
    with_history_df = with_columns(
        recent_df,
        recent_rows=f"collect_list(struct({', '.join(WEEKLY.columns)})) {FULL_SERIES_WINDOW}",
    )
    return with_history_df.filter("later_rows = 0").selectExpr(
        *FEATURE_COLUMNS, "recent_rows"
    )


def _to_error_totals(features_df: DataFrame) -> DataFrame:
    error_exprs = named_columns(
        n_rows="1",
        total_abs_error="abs(units_week - lag_2)",
        total_squared_error="(units_week - lag_2) * (units_week - lag_2)",
        total_actual="units_week",
        total_prediction="lag_2",
    )
    return features_df.filter("lag_2 IS NOT NULL").select(*ERROR_KEY, *error_exprs)


def _merge_error_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})" for name in totals.columns if name not in ERROR_KEY
    }
    return totals.groupBy(*ERROR_KEY).agg(*named_columns(**sum_exprs, **POOLED_ERRORS))
