"""Tests for reading export files. All contents are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.functions import csv_text
from shelfcast.operators.exports import get_item_lines, unpack_exports, validate_exports
from shelfcast.plans import invoices_sql
from shelfcast.session import materialize
from shelfcast.sources import exports as source
from shelfcast.sources.exports import read_exports
from shelfcast.sources.folders import list_files
from tests.building import (
    HEADER,
    export,
    make_df,
    header_without,
    item,
    collect_tuples,
    write_files,
)
from tests.comparing import assert_same_rows, run_sql

FILES_SCHEMA = "source_file string, content string"
VALID_EXPORT = export(item())


def test_validation_assigns_expected_status_to_each_file(spark):
    cases = {
        "plain.csv": (VALID_EXPORT, "accepted"),
        "no brand.csv": (
            export(item(), header=header_without("CustAddr1")),
            "accepted",
        ),
        "mark and blanks.csv": ("\ufeff\r\n \t\n" + VALID_EXPORT, "accepted"),
        "all quoted.csv": (export(item(), quoting=csv.QUOTE_ALL), "accepted"),
        "inch mark.csv": (VALID_EXPORT.replace("OATS", '12" PIZZA'), "accepted"),
        "padded type.csv": (export(item(RecType="\tDetail ")), "accepted"),
        "cut between fields.csv": (
            VALID_EXPORT[: VALID_EXPORT.index("OATS")],
            "accepted",
        ),
        "upper.CSV": (VALID_EXPORT, "ignored"),
        "old.csv.bak": ("", "ignored"),
        "nothing.csv": ("", "empty"),
        "only blanks.csv": ("\ufeff\n\r\n  ", "empty"),
        "cut in quotes.csv": (VALID_EXPORT + 'Detail,"a ""b""', "malformed"),
        "cut in header.csv": ('"RecType', "malformed"),
        "too wide.csv": (VALID_EXPORT + "," * len(HEADER), "malformed"),
        "too wide and quoted.csv": (
            VALID_EXPORT + '"a,b"' + "," * len(HEADER),
            "malformed",
        ),
        "no items.csv": (
            export(item(RecType="DETAIL", CustAddr2="Detail")),
            "no_detail",
        ),
        "no type column.csv": (
            export(item(), header=header_without("RecType")),
            "no_detail",
        ),
        "message.csv": ("Export failed\nDetail", "no_detail"),
        "no price.csv": (
            export(item(), header=header_without("Trip")),
            "missing_column",
        ),
        "padded name.csv": (
            VALID_EXPORT.replace("InvNum", "InvNum ", 1),
            "missing_column",
        ),
        "named units.csv": (
            export(item(), header=[*HEADER[:29], "Units"]),
            "missing_column",
        ),
        "narrow.csv": (export(item(), header=HEADER[:29]), "missing_column"),
    }
    files_df = make_df(
        spark, FILES_SCHEMA, [(name, text) for name, (text, _) in cases.items()]
    )
    expected = [
        (name, status, int(status == "accepted")) for name, (_, status) in cases.items()
    ]
    assert collect_tuples(validate_exports(files_df)) == sorted(expected)


def test_each_file_is_parsed_with_its_own_header(spark):
    line = item(
        "0042", " ab", "2/7/2026", "1,200", "5", "4", CustAddr2='say "hi",\r\nDetail\\'
    )
    duplicate_column_csv = export(line, header=[*HEADER, "Extra"]).replace(
        "Extra", "Trip"
    )
    reversed_columns_csv = export(
        line, header=[*reversed(HEADER[:28]), "", ""], lineterminator="\r\n"
    )
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            ("a.csv", export(line)),
            ("b.csv", duplicate_column_csv),
            ("c.csv", reversed_columns_csv),
        ],
    )
    expected_values = (
        1,
        "0042",
        "2/7/2026",
        " ab",
        "ACME",
        'say "hi",\r\nDetail\\',
        "1,200",
        "5",
        "4",
    )
    assert collect_tuples(get_item_lines(unpack_exports(files_df))) == [
        (name, *expected_values) for name in ("a.csv", "b.csv", "c.csv")
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_parsed_fields_match_csv_module(spark, rng):
    alphabet = ["a", "é🍋", ",", ",", '"', "\n", "\r\n", "\\", "'"]
    tables = [
        [
            [
                "".join(rng.choices(alphabet, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in "abc"
        ]
        for _ in range(200)
    ]
    texts = []
    for table in tables:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows(table)
        texts.append(buffer.getvalue())

    def transform_records(expression: str) -> str:
        return f"transform({csv_text.split_records('text')}, record -> {expression})"

    parsed_df = make_df(spark, "number int, text string", enumerate(texts)).selectExpr(
        "number",
        transform_records(
            f"transform({csv_text.split_raw_fields('record')}, field -> {csv_text.unquote('field')})"
        ),
        transform_records(csv_text.field_at("record", "1")),
        transform_records(csv_text.has_extra_fields("record", "2")),
        csv_text.has_unclosed_quote("text"),
    )
    for (
        index,
        fields,
        second_fields,
        has_extra_fields,
        has_unclosed_quote,
    ) in parsed_df.collect():
        assert fields == tables[index]
        assert second_fields == [
            record[1] if len(record) > 1 else None for record in tables[index]
        ]
        assert has_extra_fields == [len(record) > 2 for record in tables[index]]
        assert not has_unclosed_quote


def test_large_fields_and_files_are_not_truncated(spark):
    description = 'a "quoted", line\n' * 100_000
    text = export(item(CustAddr2=description), *[item()] * 20_000)
    lines_df = get_item_lines(
        unpack_exports(make_df(spark, FILES_SCHEMA, [("long.csv", text)]))
    )
    assert collect_tuples(lines_df, "line_no", "description_raw") == list(
        enumerate([description, *["OATS"] * 20_000], start=1)
    )


def test_folder_source_preserves_special_characters_in_names_and_reports_invalid_files(
    spark, tmp_path
):
    folder = write_files(
        tmp_path / "in [1]",
        {"a [2] (x)+%20é.csv": VALID_EXPORT, "zero.csv": "", "notes.txt": VALID_EXPORT},
    )
    (tmp_path / "in [1]" / "latin.csv").write_bytes(
        VALID_EXPORT.replace("OATS", "CRÈME").encode("latin-1")
    )
    write_files(tmp_path / "in [1]" / "nested", {"deeper.csv": VALID_EXPORT})
    assert collect_tuples(
        validate_exports(read_exports(spark, folder)), "source_file", "status"
    ) == [
        ("a [2] (x)+%20é.csv", "accepted"),
        ("latin.csv", "malformed"),
        ("notes.txt", "ignored"),
        ("zero.csv", "empty"),
    ]
    assert collect_tuples(
        read_exports(spark, f"{folder}/a [2] (x)+%20é.csv"), "content"
    ) == [(VALID_EXPORT,)]


def test_already_ingested_files_are_not_opened(spark, tmp_path):
    ingested_files = [f"known{index}.csv" for index in range(5)]
    folder = write_files(
        tmp_path / "in", dict.fromkeys([*ingested_files, "new.csv"], VALID_EXPORT)
    )
    stored_df = make_df(
        spark, "source_file string", [(name,) for name in (*ingested_files, "gone.csv")]
    )
    assert collect_tuples(
        read_exports(spark, f"{folder}/known0.csv", stored_df), "content"
    ) == [("",)]

    files_df = read_exports(spark, folder, stored_df)
    (tmp_path / "in" / "known1.csv").rename(tmp_path / "no longer there.csv")
    assert collect_tuples(files_df, "source_file", "content") == [
        *((name, "") for name in ingested_files),
        ("new.csv", VALID_EXPORT),
    ]


@pytest.mark.parametrize("limit", [3, source.LONG_EXPORT_BYTES])
def test_file_removed_after_listing_is_marked_unreadable(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(source, "LONG_EXPORT_BYTES", limit)
    listing_df = materialize(
        list_files(
            spark,
            write_files(
                tmp_path / "in", {"gone.csv": VALID_EXPORT, "here.csv": VALID_EXPORT}
            ),
        )
    )
    (tmp_path / "in" / "gone.csv").rename(tmp_path / "gone.csv")
    validation_df = validate_exports(source.read_listed_exports(listing_df)).drop(
        "received_at"
    )
    assert collect_tuples(validation_df) == [
        ("gone.csv", "unreadable", 0),
        ("here.csv", "accepted", 1),
    ]


def test_archive_preserves_folder_contents(spark, tmp_path):
    file_contents = {
        "a (1).csv": "\ufeff" + VALID_EXPORT,
        "zero.csv": "",
        "notes.txt": "line\r\n",
    }
    source.archive_exports(
        spark, write_files(tmp_path / "in", file_contents), tmp_path / "all.parquet"
    )
    assert collect_tuples(
        read_exports(spark, tmp_path / "all.parquet"), "source_file", "content"
    ) == sorted(file_contents.items())


def test_archive_splits_large_file_into_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source, "LONG_EXPORT_BYTES", 1000)
    monkeypatch.setattr(source, "BLOCK_BYTES", 500)
    text = export(*[item(CustAddr2="two\nlines é")] * 100)
    archive_path = str(tmp_path / "all.parquet")
    source.archive_exports(
        spark,
        write_files(tmp_path / "in", {"long.csv": text, "short.csv": VALID_EXPORT}),
        archive_path,
    )
    blocks = collect_tuples(
        spark.read.parquet(archive_path).filter("source_file = 'long.csv'"),
        "block",
        "content",
    )
    assert len(blocks) > 10 and "".join(content for _, content in blocks) == text
    assert collect_tuples(
        validate_exports(read_exports(spark, archive_path)), "detail_rows"
    ) == [(1,), (100,)]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_exports(spark, tmp_path / "nowhere")


@pytest.mark.parametrize("form", ["archive", "folder"])
def test_chunked_read_of_large_exports_matches_reference_sql(
    spark, odd_dir, tmp_path, monkeypatch, form
):
    monkeypatch.setattr(source, "LONG_EXPORT_BYTES", 3)
    monkeypatch.setattr(source, "BLOCK_BYTES", 1 if form == "archive" else 200)
    path = f"{odd_dir}/invoice_files.parquet"
    if form == "folder":
        path = write_files(
            tmp_path / "in",
            dict(collect_tuples(spark.read.parquet(path), "source_file", "content")),
        )

    chunks_df = read_exports(spark, path).drop("received_at")

    assert chunks_df.filter("source_file = 'copies.csv'").count() > 50
    assert_same_rows(
        validate_exports(chunks_df),
        run_sql(odd_dir, invoices_sql.INVOICE_FILE_VALIDATION),
    )
    assert_same_rows(
        get_item_lines(unpack_exports(chunks_df)),
        run_sql(odd_dir, invoices_sql.INVOICE_DETAIL_EXTRACT),
    )


def test_chunked_read_distinguishes_opening_and_closing_quotes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(source, "LONG_EXPORT_BYTES", 3)
    monkeypatch.setattr(source, "BLOCK_BYTES", 1)
    descriptions = ["\n", "\n\n\n", ",\n,", '"\n"', "a\nDetail,1,2\nb", "plain"]
    folder = write_files(
        tmp_path / "in",
        {"a+b %.csv": export(*(item(CustAddr2=text) for text in descriptions))},
    )
    lines_df = get_item_lines(unpack_exports(read_exports(spark, folder)))
    expected = [
        ("a+b %.csv", *numbered_line)
        for numbered_line in enumerate(descriptions, start=1)
    ]
    assert (
        collect_tuples(lines_df, "source_file", "line_no", "description_raw")
        == expected
    )


def test_unclosed_quote_in_large_export_does_not_create_oversized_chunk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(source, "LONG_EXPORT_BYTES", 3)
    monkeypatch.setattr(source, "BLOCK_BYTES", 80)
    text = VALID_EXPORT + 'Detail,"stray\n' + "Detail,1,2\n" * 5_000
    chunks_df = read_exports(
        spark, write_files(tmp_path / "in", {"stray.csv": text, "long.txt": text})
    )
    assert chunks_df.selectExpr("max(length(content))").first()[0] < 2 * len(
        VALID_EXPORT
    )
    assert collect_tuples(validate_exports(chunks_df), "status") == [
        ("ignored",),
        ("malformed",),
    ]
