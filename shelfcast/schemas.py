"""Table schemas and the column definitions shared between jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(18, 4)
AMOUNT_TOTAL_TYPE = DecimalType(28, 4)

LINE_KEY = ("invoice_num", "sku_id")
WEEK_KEY = ("week_start", "sku_id")
FILE_ORDER = ("source_file", "line_no")
ARRIVAL_ORDER = ("received_at", *FILE_ORDER)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, not-null and unique constraints, and column defaults as SQL expressions.

    Rows with the same ``cluster_by`` values are co-located so that an upsert rewrites few files.
    Each file is sorted by ``sort_by`` to enable data skipping for selective filters.
    """

    name: str
    schema: StructType
    unique: tuple[tuple[str, ...], ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


EXPORTS = TableSpec(
    "invoice_files",
    StructType()
    .add("source_file", StringType(), nullable=False)
    .add("received_at", TimestampType(), nullable=False)
    .add("content", StringType(), nullable=False),
    unique=(("source_file",),),
)

STAGING = TableSpec(
    "invoice_detail_raw",
    StructType()
    .add("id", LongType(), nullable=False)
    .add("source_file", StringType(), nullable=False)
    .add("inv_num", StringType())
    .add("invoice_date_raw", StringType())
    .add("sku_id_raw", StringType())
    .add("description_raw", StringType())
    .add("brand_raw", StringType())
    .add("qty_raw", StringType())
    .add("reg_unit_raw", StringType())
    .add("net_unit_raw", StringType())
    .add("inserted_at", TimestampType()),
    unique=(("id",),),
    defaults={"inserted_at": "current_timestamp()"},
)

LINE_ITEMS = TableSpec(
    "line_items",
    StructType()
    .add("id", LongType(), nullable=False)
    .add("source_file", StringType(), nullable=False)
    .add("invoice_num", StringType(), nullable=False)
    .add("invoice_date", DateType(), nullable=False)
    .add("sku_id", StringType(), nullable=False)
    .add("description", StringType())
    .add("units", AMOUNT_TYPE, nullable=False)
    .add("reg_unit_price", AMOUNT_TYPE)
    .add("net_unit_price", AMOUNT_TYPE)
    .add("discount_pct", IntegerType(), nullable=False)
    .add("promo_flag", IntegerType(), nullable=False),
    unique=(("id",), LINE_KEY),
    defaults={"discount_pct": "0", "promo_flag": "0"},
    sort_by=LINE_KEY,
)

WEEKLY = TableSpec(
    "sku_weekly",
    StructType()
    .add("week_start", DateType(), nullable=False)
    .add("sku_id", StringType(), nullable=False)
    .add("units_week", DoubleType(), nullable=False)
    .add("avg_net_price", DoubleType())
    .add("avg_discount_pct", DoubleType())
    .add("promo_flag_week", IntegerType(), nullable=False),
    unique=(WEEK_KEY,),
    cluster_by=("week_start",),
)

# Unconstrained variants of the same tables, with ``row_no`` recording insertion order.
_ROW_NO_FIELD = StructField("row_no", LongType(), nullable=False)
UNCHECKED_LINE_ITEMS, UNCHECKED_WEEKLY = (
    TableSpec(
        f"unchecked_{spec.name}", StructType([_ROW_NO_FIELD, *spec.schema.toNullable()])
    )
    for spec in (LINE_ITEMS, WEEKLY)
)

COMPETITOR_PRICES = TableSpec(
    "competitor_prices",
    StructType()
    .add("observation_id", LongType(), nullable=False)
    .add("sku_id", StringType())
    .add("competitor", StringType(), nullable=False)
    .add("observed_at", TimestampType(), nullable=False)
    .add("price", AMOUNT_TYPE),
)

LEAD_TIMES = TableSpec(
    "lead_times",
    StructType()
    .add("sku_id", StringType(), nullable=False)
    .add("valid_from", DateType())
    .add("lead_time_days", IntegerType()),
)

HOLIDAYS = TableSpec(
    "holidays",
    StructType()
    .add("holiday_date", DateType(), nullable=False)
    .add("holiday_name", StringType()),
)

WEATHER = TableSpec(
    "weather_days",
    StructType()
    .add("obs_date", DateType(), nullable=False)
    .add("reported_at", TimestampType(), nullable=False)
    .add("temp_c", DoubleType())
    .add("rain_mm", DoubleType()),
)

# Business columns of an invoice line, excluding the surrogate key and source file.
LINE_VALUE_COLUMNS = tuple(
    name for name in LINE_ITEMS.columns if name not in ("id", "source_file")
)

# The label column, and the numeric features in the order the model expects.
TARGET = "target_next_week"
HISTORY_FEATURES = ("lag_1", "lag_2", "lag_4", "roll_mean_4", "roll_mean_8")
PRICE_FEATURES = ("avg_net_price", "avg_discount_pct", "promo_flag_week")
CALENDAR_FEATURES = ("month", "weekofyear")
NUMERIC_INPUTS = (*HISTORY_FEATURES, *PRICE_FEATURES, *CALENDAR_FEATURES)
DATASET_COLUMNS = (*WEEKLY.columns, *HISTORY_FEATURES, *CALENDAR_FEATURES, TARGET)
DATASET_TYPES = {
    **{column.name: column.dataType.simpleString() for column in WEEKLY.schema},
    **dict.fromkeys(HISTORY_FEATURES, "double"),
    **dict.fromkeys(CALENDAR_FEATURES, "int"),
    TARGET: "double",
}
