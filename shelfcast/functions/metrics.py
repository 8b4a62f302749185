"""Forecast error metrics. Each compares a prediction column with next week's actual units."""

from __future__ import annotations

from shelfcast.schemas import TARGET

# Floating-point sums depend on summation order, so means are rounded to this many decimals before comparison.
COMPARISON_DECIMALS = 6

# MAE and RMSE pooled across groups, computed from per-group totals.
POOLED_ERRORS = {
    "mae": "sum(total_abs_error) / sum(n_rows)",
    "rmse": "sqrt(sum(total_squared_error) / sum(n_rows))",
}


def residual(prediction: str = "prediction") -> str:
    return f"({TARGET} - {prediction})"


def mae(prediction: str = "prediction") -> str:
    return f"avg(abs({residual(prediction)}))"


def rmse(prediction: str = "prediction") -> str:
    """Compute the root mean squared error, clamped so rounding cannot put it below the MAE when all errors are equal."""
    error = residual(prediction)
    return f"greatest(sqrt(avg({error} * {error})), {mae(prediction)})"


def bias(prediction: str = "prediction") -> str:
    """Compute the mean of prediction minus actual. Positive values indicate over-forecasting."""
    return f"avg({prediction} - {TARGET})"


def round_for_comparison(value: str) -> str:
    return f"round({value}, {COMPARISON_DECIMALS})"
