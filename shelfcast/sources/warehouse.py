"""The warehouse tables for a single grocer, stored under one root folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfcast.schemas import LINE_ITEMS, STAGING, WEEKLY
from shelfcast.sources.datasets import Datasets
from shelfcast.sources.table import Table
from shelfcast.sources.versions import VersionedFolder


class Warehouse:
    """The staging, line-item and weekly demand tables, plus the job outputs derived from them."""

    DECLARED = (STAGING, LINE_ITEMS, WEEKLY)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.declared_tables = tuple(
            Table(spark, f"{folder}/{spec.name}", spec) for spec in self.DECLARED
        )
        self.staging, self.line_items, self.weekly = self.declared_tables
        self.datasets = Datasets(spark, f"{folder}/datasets")
        self.load_log = Table(spark, f"{folder}/load_log")
        self.correction_log = Table(spark, f"{folder}/correction_log")
        self.quarantine = Table(spark, f"{folder}/quarantine")
        self.naive_forecast = Table(spark, f"{folder}/naive_forecast")
        self.model_forecast = Table(spark, f"{folder}/model_forecast")
        self.stale_weeks = Table(spark, f"{folder}/stale_weeks")
        self.history = Table(spark, f"{folder}/weekly_history")
        self.sku_errors = Table(spark, f"{folder}/sku_errors")
        self.prediction_intervals = Table(spark, f"{folder}/prediction_intervals")
        self.inventory_plan = Table(spark, f"{folder}/inventory_plan")

    @property
    def versioned_folders(self) -> list[VersionedFolder]:
        return [
            member
            for member in vars(self).values()
            if isinstance(member, VersionedFolder)
        ]

    def set_up(self) -> Warehouse:
        """Create the three declared tables or add their missing columns. Idempotent."""
        for table in self.declared_tables:
            table.create()
        return self

    def reset(self) -> Warehouse:
        """Truncate the three declared tables. Their ids restart at 1 and streams start from a new checkpoint."""
        for table in reversed(self.declared_tables):
            table.create().clear()
        return self
