"""Generate all input tables from fixed seeds, with mostly edge-case data.

All data is synthetic, and the malformed exports are corrupted on purpose.
"""

from __future__ import annotations

import csv
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from shelfcast import schemas
from tests.building import (
    HEADER,
    make_arrow_table,
    export,
    header_without,
    item,
    make_line_item,
    week_date,
)

# IDs that are easily confused, or that sort differently in code point, UTF-16 and numeric order.
SKUS = (
    "007",
    "7",
    "10",
    "9",
    "ab",
    "AB",
    "ab ",
    "é",
    "Ａ",
    "\U0001f34b",
    "it's",
    'a"b,c',
)
WEEKS = 60
NUMBER_STRINGS = (
    "1",
    "2.5",
    "-3",
    "0",
    "1,200",
    " 4\t",
    "1.2e1",
    "+.5",
    "0.03125",
    "$4",
    "(5)",
    "2d",
    "NA",
    "",
    "1e15",
)
DESCRIPTIONS = (
    "OATS",
    'a "b", c',
    "two\nDetail,lines",
    "crlf\r\ninside",
    "back\\slash",
    "null",
    " NA",
    "緑茶",
)


def write(output_dir: Path, with_rows: bool = True) -> str:
    generators = (
        (schemas.EXPORTS, _generate_exports),
        (schemas.STAGING, _generate_staging_rows),
        (schemas.LINE_ITEMS, _generate_line_items),
        (schemas.WEEKLY, _generate_weekly_rows),
        (
            schemas.UNCHECKED_LINE_ITEMS,
            lambda random: _generate_unvalidated_rows(
                random, _generate_line_items(random)
            ),
        ),
        (
            schemas.UNCHECKED_WEEKLY,
            lambda random: _generate_unvalidated_rows(
                random, _generate_weekly_rows(random)
            ),
        ),
        (schemas.COMPETITOR_PRICES, _generate_competitor_prices),
        (schemas.LEAD_TIMES, _generate_lead_times),
        (schemas.HOLIDAYS, _generate_holidays),
        (schemas.WEATHER, _generate_weather),
    )
    for spec, generate_rows in generators:
        random = Random(spec.name)
        rows = list(generate_rows(random)) if with_rows else []
        random.shuffle(rows)
        pq.write_table(
            make_arrow_table(spec.schema, rows), output_dir / f"{spec.name}.parquet"
        )
    return str(output_dir)


def _random_date(random: Random) -> date:
    return week_date(0) + timedelta(days=random.randrange(7 * WEEKS))


def _random_week_boundary_timestamp(random: Random) -> datetime:
    midnight = datetime.combine(
        week_date(random.randrange(WEEKS)), time(), timezone.utc
    )
    return midnight + timedelta(microseconds=random.choice([-1, 0, 0, 1]))


def _random_date_string(random: Random, day: date) -> str:
    parseable_dates = [
        f"{day:%m/%d/%Y}",
        f"{day.month}/{day.day}/{day.year}",
        f" {day} ",
    ]
    return random.choice(
        parseable_dates * 12 + [f"{day:%m/%d/%y}", "02/30/2025", "N/A"]
    )


def _generate_exports(random: Random):
    file_contents = {}
    for week_index in range(WEEKS):
        lines = [
            item(
                random.choice([f"inv{week_index}"] * 20 + ["inv0", "None"]),
                sku,
                _random_date_string(
                    random, week_date(week_index) + timedelta(days=random.randrange(7))
                ),
                random.choice(NUMBER_STRINGS[:8] * 3 + NUMBER_STRINGS[9:]),
                random.choice(NUMBER_STRINGS),
                random.choice(NUMBER_STRINGS[:9] * 3 + NUMBER_STRINGS),
                RecType=random.choice(["Detail"] * 20 + [" Detail\t", "DETAIL"]),
                CustAddr2=random.choice(DESCRIPTIONS),
            )
            for sku in (*SKUS, *random.choices([*SKUS, "NULL"], k=4))
        ]
        header = [
            *random.sample(
                header_without("CustAddr1" if week_index % 5 == 0 else "-")[:28], 28
            ),
            "",
            "",
        ]
        dialect = {
            "lineterminator": random.choice(["\n", "\r\n", "\n\n"]),
            "quoting": random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        }
        file_name = (
            f"f{week_index}.csv" if week_index % 3 else f"F {week_index} (é).csv"
        )
        file_contents[file_name] = random.choice(
            ["", "\ufeff", "\ufeff\r\n\n"]
        ) + export(*lines, header=header, **dialect)
    valid_export = export(item("late"))
    file_contents |= {
        "f1.csv": export(item(units="none usable")),
        "f2.csv": valid_export + 'Detail,"cut off',
        "f20.csv": export(item(units="none usable")),
        "blank.csv": "\ufeff\n\r\n",
        "empty.csv": "",
        "wide.csv": valid_export + "," * len(HEADER),
        "message.csv": "Export failed\nTry again later.",
        "no_price.csv": export(item(), header=header_without("Trip")),
        "upper.CSV": valid_export,
        "copies.csv": export(*[item("inv30", "007")] * 300),
    }
    for file_name, content in file_contents.items():
        yield file_name, _random_week_boundary_timestamp(random), content


def _generate_staging_rows(random: Random):
    for row_id in random.sample(range(-50, 10**12), 300):
        file_index = random.randrange(24)
        string_values = [
            f"inv{random.choice([file_index, 0])}",
            _random_date_string(random, _random_date(random)),
            random.choice(SKUS),
            random.choice(DESCRIPTIONS),
            random.choice(["ACME", "acme", ""]),
            *random.choices(NUMBER_STRINGS, k=3),
        ]
        values = [*string_values, _random_week_boundary_timestamp(random)]
        yield row_id, f"f{file_index}.csv", *(
            None if random.random() < 0.1 else value for value in values
        )


def _generate_line_items(random: Random):
    keys = [
        (invoice_index, sku)
        for invoice_index in range(-150, 12)
        for sku in (*SKUS, "")
        if random.random() < 0.5
    ]
    for index, (invoice_index, sku) in enumerate(keys):
        yield make_line_item(
            index**4 - 1000,
            sku,
            week_date(0)
            + timedelta(days=3 * invoice_index - random.choice([0] * 9 + [40, 200])),
            random.choice(["1", "2.25", "0", "-4", "30"]),
            random.choice([None, "0", "-1", *["2.5", "3.1416"] * 5]),
            random.choice([0, 0, 5, 31, 110]),
            f"inv{invoice_index}",
            f"f{min(invoice_index, 8)}.csv",
        )


def _generate_weekly_rows(random: Random):
    weeks_per_sku = {sku: WEEKS for sku in SKUS} | {
        f"rows{count}": count for count in (1, 7, 8, 9, 10, 22, 23)
    }
    for sku, n_weeks in {
        **weeks_per_sku,
        "": 30,
        "flat": 30,
        "level": 30,
        "returns": 30,
    }.items():
        for week_index in range(n_weeks):
            if sku not in SKUS:
                units = {"flat": 6, "level": 6, "returns": -(week_index % 2)}.get(
                    sku, week_index // 5
                )
                yield week_date(WEEKS - n_weeks + week_index), sku, float(
                    units
                ), 2.0, 0.0, 0
            elif random.random() < (0.6 if sku.isdigit() else 0.95):
                discount = random.choice(
                    [None, *[0.0, 0.05, 1.0, 5.0, 10.0, 20.0, 35.0, 100.0, 110.0] * 2]
                )
                units = random.choice([0, -2, 0.25, 4, 4, 4, 4, 40 if sku < "8" else 5])
                price = random.choice([None, -1.0, *[2.5] * 15])
                yield week_date(week_index), sku, float(units), price, discount, int(
                    (discount or 0) > 30
                )


def _generate_unvalidated_rows(random: Random, valid_rows):
    rows = list(valid_rows)
    for row_no in random.sample(range(-50, 10**12), 900):
        row = random.choice([rows[0], *random.sample(rows, 2)])
        yield row_no, *(None if random.random() < 0.04 else value for value in row)


def _generate_competitor_prices(random: Random):
    for observation_id in range(600):
        price = random.choice(
            [None, Decimal(0), *(Decimal(cents) / 100 for cents in range(195, 205))]
        )
        sku = random.choice([None, "unknown", *SKUS[:4], *["007"] * 4])
        row = (
            observation_id,
            sku,
            random.choice(["shop", "Shop", "mart"]),
            _random_week_boundary_timestamp(random),
            price,
        )
        yield from [row] * random.choice([1, 1, 2])


def _generate_lead_times(random: Random):
    start_dates = [
        None,
        week_date(0),
        week_date(WEEKS - 1),
        week_date(WEEKS - 1) + timedelta(days=1),
    ]
    for _ in range(60):
        yield random.choice(SKUS[2:]), random.choice(start_dates), random.choice(
            [None, -3, 0, 3, 10]
        )


def _generate_holidays(random: Random):
    for _ in range(40):
        yield from [
            (_random_date(random), random.choice([None, "Fair Day"]))
        ] * random.choice([1, 2])


def _generate_weather(random: Random):
    for _ in range(500):
        reported_at = datetime(2027, 1, random.choice([1, 2]), tzinfo=timezone.utc)
        yield _random_date(random), reported_at, random.choice(
            [None, -3.1, 20.4]
        ), random.choice([None, 0.0, 1.7])
