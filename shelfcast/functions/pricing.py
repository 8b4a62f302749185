"""Discounts and promotions."""

from __future__ import annotations

# A line is flagged as a promotion when its rounded discount exceeds this percentage.
PROMO_THRESHOLD_PCT = 30

_LARGEST_INT = 2**31 - 1


def discount_pct(regular_price: str, net_price: str) -> str:
    """Compute the discount as an integer percentage, rounded half to even, or 0 if either price is null or invalid.

    Double precision and the order of operations determine how edge cases such as 2.00 to 1.39 round.
    Negative net prices give more than 100, and extreme results are capped at the maximum 32-bit integer.
    """
    percent = f"IF({regular_price} > 0, rint((double({regular_price}) - double({net_price})) / double({regular_price}) * 100), NULL)"
    return f"int(least(greatest({percent}, 0), {_LARGEST_INT}))"


def promo_flag(discount: str, threshold: int = PROMO_THRESHOLD_PCT) -> str:
    return f"int({discount} > {threshold})"
