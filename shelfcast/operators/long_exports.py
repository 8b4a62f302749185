"""Split exports that are too large for one task into chunks that can be parsed in parallel.

A chunk is the file's header followed by complete records, so it parses like any small export. Its
``lines_before`` column counts the item lines in the preceding chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions import csv_text
from shelfcast.functions.sql_text import array, with_columns, named_columns
from shelfcast.operators.exports import ACCEPTED, LINE_OFFSET_COLUMN, validate_exports
from shelfcast.session import materialize, ensure_parallelism

_CHUNK_KEY = ["source_file", "piece"]

# If a file's chunks have different statuses, the file gets the one listed first.
_STATUS_PRECEDENCE = ("malformed", "missing_column", ACCEPTED, "no_detail", "empty")


def split_into_blocks(files: DataFrame, block_chars: int) -> DataFrame:
    """Split each ``content`` at the first line feed after every ``block_chars`` characters."""
    blocks_expr = (
        rf"regexp_extract_all(content, r'(?s).{{1,{block_chars}}}+[^\n]*\n?', 0)"
    )
    blocks = files.selectExpr(
        "source_file", "received_at", f"posexplode({blocks_expr}) AS (block, text)"
    )
    return blocks.repartition("source_file", "block")


def build_chunks(blocks: DataFrame) -> DataFrame:
    """Assemble ordered blocks of complete lines into chunks, keeping an accepted file's chunks with item lines.

    A rejected file keeps one chunk that fails validation the same way; a null block yields null content. Window
    functions here process one small metadata row per block or chunk, never the file's text.
    """
    blocks = materialize(blocks)
    unreadable = (
        blocks.filter("text IS NULL").select("source_file", "received_at").distinct()
    )
    readable = (
        blocks
        if unreadable.isEmpty()
        else materialize(blocks.join(unreadable, "source_file", "left_anti"))
    )
    return _chunk_readable_blocks(readable).unionByName(
        unreadable, allowMissingColumns=True
    )


def _chunk_readable_blocks(blocks: DataFrame) -> DataFrame:
    chunks = ensure_parallelism(
        materialize(_with_headers(_merge_quoted_blocks(blocks))), *_CHUNK_KEY
    )
    file_partition = "PARTITION BY source_file"
    precedence = f"array_position({array(map(repr, _STATUS_PRECEDENCE))}, status)"
    statuses = with_columns(
        validate_exports(chunks, suffix=""),
        deciding=f"min(struct({precedence}, piece, status)) OVER ({file_partition})",
        **{
            LINE_OFFSET_COLUMN: f"sum(detail_rows) OVER ({file_partition} ORDER BY piece) - detail_rows"
        },
    )
    selected = statuses.filter(
        f"IF(deciding.status = '{ACCEPTED}', status = '{ACCEPTED}', piece = deciding.piece)"
    )
    return materialize(
        chunks.join(selected.select(*_CHUNK_KEY, LINE_OFFSET_COLUMN), _CHUNK_KEY).drop(
            "piece"
        )
    )


def _merge_quoted_blocks(blocks: DataFrame) -> DataFrame:
    """Merge each block that starts inside a quoted field into the previous block.

    Each block is scanned twice, once assuming it starts outside quotes and once inside. A block either
    preserves, flips or resets the quote state, so its end state is the state at the last reset
    combined with the number of flips since.
    """
    file_window = "OVER (PARTITION BY source_file ORDER BY block)"
    quote_prefixed_text = """'"' || text"""
    transitions = blocks.select(
        "source_file",
        "block",
        *named_columns(
            from_outside=csv_text.has_unclosed_quote("text"),
            from_inside=csv_text.has_unclosed_quote(quote_prefixed_text),
        ),
    )
    with_flips = with_columns(
        transitions, flips=f"sum(int(from_outside AND NOT from_inside)) {file_window}"
    )
    last_reset = f"last(IF(from_outside = from_inside, int(from_outside) - flips, NULL)) IGNORE NULLS {file_window}"
    quote_states = with_columns(
        with_flips, ends_outside=f"int((nvl({last_reset}, 0) + flips) % 2 = 0)"
    )
    numbered = with_columns(
        quote_states,
        piece=f"sum(ends_outside) {file_window} - ends_outside",
        starts_piece=f"lag(ends_outside, 1, 1) {file_window} = 1",
        closed_pieces="sum(ends_outside) OVER (PARTITION BY source_file)",
    )
    # An unclosed quote makes the file malformed; the first block of that chunk is enough to detect it.
    block_to_chunk = numbered.filter("starts_piece OR piece < closed_pieces").select(
        "source_file", "block", "piece"
    )
    return (
        blocks.join(block_to_chunk, ["source_file", "block"])
        .groupBy("source_file", "received_at", "piece")
        .agg(
            *named_columns(
                text="array_join(sort_array(collect_list(struct(block, text))).text, '')"
            )
        )
    )


def _with_headers(chunks: DataFrame) -> DataFrame:
    first_records = chunks.selectExpr(
        "source_file", "piece", f"nullif({csv_text.first_record('text')}, '') AS record"
    )
    prior_window = "OVER (PARTITION BY source_file ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    headers = first_records.selectExpr(
        "source_file", "piece", f"first(record) IGNORE NULLS {prior_window} AS header"
    )
    content = r"concat_ws('\r\n', header, text) AS content"
    return chunks.join(headers, _CHUNK_KEY).selectExpr(
        "source_file", "received_at", "piece", content
    )
