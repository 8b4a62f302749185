"""Job that publishes the per-SKU inventory plan for buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.jobs.weekly import refresh_weekly
from shelfcast.operators.inventory import build_inventory_plan
from shelfcast.operators.naive import compute_naive_intervals
from shelfcast.operators.splits import split_per_sku
from shelfcast.sources.warehouse import Warehouse


def publish_inventory_plan(warehouse: Warehouse, lead_times: DataFrame) -> DataFrame:
    """Update weekly demand and overwrite the inventory plan.

    Also publishes prediction intervals for the test weeks, which indicate how reliable the plan is.
    """
    refresh_weekly(warehouse)
    weekly = warehouse.weekly.read()
    warehouse.prediction_intervals.replace(
        compute_naive_intervals(split_per_sku(weekly))
    )
    return warehouse.inventory_plan.replace(build_inventory_plan(weekly, lead_times))
