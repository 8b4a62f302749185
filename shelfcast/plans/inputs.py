"""Input table readers for the built-in queries, and a scratch warehouse for queries that write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import EXPORTS, LINE_ITEMS, STAGING, WEEKLY, TableSpec
from shelfcast.session import create_scratch_folder
from shelfcast.sources.exports import read_exports
from shelfcast.sources.filesystem import escape_glob
from shelfcast.sources.warehouse import Warehouse


def get_table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(
        escape_glob(get_table_path(data_dir, spec))
    )


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exports(spark, get_table_path(data_dir, EXPORTS))


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGING)


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINE_ITEMS)


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEEKLY)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse, seeding the ``seed_specs`` tables from ``data_dir`` and leaving the rest empty."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    for table in warehouse.declared_tables:
        if table.spec in seed_specs:
            table.start_from(get_table_path(data_dir, table.spec), table.spec.schema)
        else:
            table.create()
    return warehouse
