"""Builders for small test inputs. All invoices, products and prices in the tests are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MONDAY = date(2025, 1, 6)

NAMED_COLUMNS = (
    "RecType",
    "InvNum",
    "InvoiceDate",
    "CustAddr1",
    "CustAddr2",
    "Trip",
    "ZipCode",
)
HEADER = (*NAMED_COLUMNS, *(f"Other{index}" for index in range(21)), "", "")


def week_date(week_offset: int) -> date:
    return MONDAY + timedelta(weeks=week_offset)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema, rows
        )
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*columns)
        .collect()
    ]


def item(
    invoice="1",
    sku="007",
    day="02/17/2026",
    units="1",
    regular_price="10",
    net="10",
    **overrides: str,
) -> dict:
    """Build a detail record, keyed by each value's column name or index in the export."""
    named_fields = {
        "RecType": "Detail",
        "InvNum": invoice,
        "InvoiceDate": sku,
        "Trip": regular_price,
        "ZipCode": net,
    }
    return {
        **named_fields,
        "CustAddr1": "ACME",
        "CustAddr2": "OATS",
        28: day,
        29: units,
        **overrides,
    }


def export(*items: Mapping, header: Sequence[str] = HEADER, **csv_options) -> str:
    """Build an export's CSV text: two header rows, an invoice record, the detail records and a short total record."""
    records = [
        {"RecType": "Header", "CustAddr2": "Rear dock, gate 2"},
        {"RecType": "RecType"},
        *items,
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **csv_options})
    writer.writerow(header)
    writer.writerows(
        [record.get(name or index, "") for index, name in enumerate(header)]
        for record in records
    )
    writer.writerow(["Total", len(items)])
    return buffer.getvalue()


def header_without(name: str) -> list[str]:
    return ["Unused" if column == name else column for column in HEADER]


def write_files(folder: Path, contents_by_name: Mapping[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in contents_by_name.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def make_line_item(
    line_id: int,
    sku="A",
    day=MONDAY,
    units="1",
    net="2",
    discount=0,
    invoice=None,
    file="old.csv",
) -> tuple:
    """Build a row for the line-item table."""
    price = None if net is None else Decimal(net)
    invoice = f"inv{line_id}" if invoice is None else invoice
    return (
        line_id,
        file,
        invoice,
        day,
        sku,
        "OATS",
        Decimal(units),
        Decimal(10),
        price,
        discount,
        int(discount > 30),
    )


def make_weekly_rows(
    sku: str, units: Iterable[float], start: int = 0, step: int = 1
) -> list[tuple]:
    """Build weekly table rows for one SKU, with no discounts."""
    return [
        (week_date(start + index * step), sku, float(units_sold), 2.0, 0.0, 0)
        for index, units_sold in enumerate(units)
    ]
