"""Deduplicate substrings across documents using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Each document is split into blocks that overlap by the window width minus one word, and each block is both a
target and a reference. Parsing each block against all earlier ones would be quadratic, so an index of window
fingerprints first maps each target window to one earlier block that contains it. The target is then
greedily factorized against those blocks at word level, and the factors become the duplicate spans.

Fingerprints are only used to select references. A hash collision cannot cause a false removal, but it can cause
one duplicate window to be missed, with probability (number of windows in the corpus) / 2**64.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    first,
    octet_length,
    sort_array,
    struct,
)

from shelfcast.llm.arrays import (
    flatten_bytes,
    dictionary_encode,
    pair_hash,
    run_start_mask,
    min_by_group,
)
from shelfcast.llm.batches import map_batches
from shelfcast.llm.postings import (
    DEFAULT_SIZING,
    PartitionSizing,
    build_bucketed_postings,
)
from shelfcast.llm.tables import (
    select_id_and_text,
    broadcast_if_small,
    checkpoint_to_parquet,
)
from shelfcast.llm.words import is_word_byte, find_word_boundaries, word_windows

WINDOW_WORDS = 13
BLOCK_WINDOWS = 128
REQUESTS_PER_ROW = 5_000
_BYTES_PER_WORD = 6

_LINK_COLUMNS = ("doc_id", "block", "source_id", "source_block")
SPAN_COLUMNS = ("doc_id", "first_word", "n_words", "source_id", "source_word")


class Factor(NamedTuple):
    start: int
    length: int
    reference: int
    reference_start: int


def _long_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in columns)


def _sliding_windows(words: Sequence[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[shift:] for shift in range(width)), strict=False)


def factorize(
    target: Sequence[bytes], references: Sequence[Sequence[bytes]], width: int
) -> Iterator[Factor]:
    """Yield factors of at least ``width`` words, greedily taking the longest match in any reference.

    A window that straddles the end of a factor may match elsewhere, so parsing resumes at the first such
    window rather than after the factor. The factors therefore cover every target window found in a reference.
    """
    index = defaultdict(list)
    for ref_idx, reference in enumerate(references):
        for ref_start, window in enumerate(_sliding_windows(reference, width)):
            index[window].append((ref_idx, ref_start))

    start = 0
    while start + width <= len(target):
        best = Factor(start, 0, 0, 0)
        for ref_idx, ref_start in index.get(tuple(target[start : start + width]), ()):
            reference, length = references[ref_idx], width
            max_length = min(len(target) - start, len(reference) - ref_start)
            if max_length <= best.length:
                continue
            while (
                length < max_length
                and target[start + length] == reference[ref_start + length]
            ):
                length += 1
            if length > best.length:
                best = Factor(start, length, ref_idx, ref_start)
        if best.length:
            yield best
        start += max(1, best.length - width + 1)


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    records = records[:, run_start_mask(*records)]
    records = records[:, np.lexsort(records[::-1])]
    return records[:, run_start_mask(*records)]


def _build_index_entries(
    docs: pa.RecordBatch, width: int, block_windows: int
) -> np.ndarray:
    """Build (key, doc_id, block) postings so that each block shares a key with the earlier blocks it references.

    Only the batch's earliest document containing a window is indexed under its fingerprint. Later documents are
    keyed by that document's block, so even a passage in a third of all documents does not create a hot key.
    """
    docs = docs.sort_by("doc_id")
    rows, positions, fingerprints = word_windows(docs["text"], width)
    ids = docs["doc_id"].to_numpy()[rows]
    blocks = positions // block_windows
    codes, distinct = dictionary_encode(fingerprints)
    first_idx = min_by_group(codes, np.arange(len(codes)), len(distinct))[codes]
    is_duplicate = ids != ids[first_idx]
    is_indexed = ~is_duplicate & (
        (first_idx == np.arange(len(codes))) | (blocks != blocks[first_idx])
    )

    source_ids = ids[first_idx[is_duplicate]]
    source_blocks = blocks[first_idx[is_duplicate]]
    keys = pair_hash(source_ids, source_blocks).view(np.int64)
    return np.hstack(
        [
            np.stack([fingerprints[is_indexed], ids[is_indexed], blocks[is_indexed]]),
            _deduplicate_records(np.stack([keys, source_ids, source_blocks])),
            _deduplicate_records(
                np.stack([keys, ids[is_duplicate], blocks[is_duplicate]])
            ),
        ]
    )


def _find_reference_blocks(
    docs: DataFrame, width: int, block_windows: int, sizing: PartitionSizing
) -> DataFrame:
    """Find the earlier blocks to factorize each target block against, at most one per window."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    postings_fn = partial(
        _build_index_entries, width=width, block_windows=block_windows
    )
    postings = build_bucketed_postings(
        docs,
        postings_fn,
        ("key", "doc_id", "block"),
        n_bytes // _BYTES_PER_WORD,
        sizing,
    )
    key_window = (
        Window.partitionBy("key", "bucket")
        .orderBy("doc_id", "block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    source_columns = {
        "source_id": first("doc_id").over(key_window),
        "source_block": first("block").over(key_window),
    }
    return (
        postings.withColumns(source_columns)
        .filter("doc_id != source_id")
        .select(*_LINK_COLUMNS)
        .distinct()
    )


def _build_block_requests(links: DataFrame) -> DataFrame:
    """Collect each document's target blocks (``own``) and the blocks that other targets reference (``lent``).

    Heavily referenced documents are salted across several rows to limit skew.
    """
    slice_counts = links.groupBy("source_id").agg(
        ceil(count("*") / REQUESTS_PER_ROW).alias("n_slices")
    )
    reference_requests = links.join(
        broadcast_if_small(checkpoint_to_parquet(slice_counts.filter("n_slices > 1"))),
        "source_id",
        "left",
    ).selectExpr(
        "struct(doc_id, block, source_block) AS lent",
        "nvl(pmod(xxhash64(doc_id, block), n_slices), 0) AS slice",
        "source_id AS doc_id",
    )
    requests = reference_requests.unionByName(
        links.selectExpr("doc_id", "0L AS slice", "block AS own"),
        allowMissingColumns=True,
    )
    agg_exprs = collect_set("own").alias("own"), collect_list("lent").alias("lent")
    return requests.groupBy("doc_id", "slice").agg(*agg_exprs).drop("slice")


def _extract_blocks(
    docs: pa.RecordBatch, width: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each requested block's words, keyed by target. Output is batched because the fan-out can be very large."""

    def iter_block_rows() -> Iterator[tuple]:
        for source_id, text, target_blocks, reference_requests in zip(
            *docs.to_pydict().values(), strict=True
        ):
            words = text.split()
            requests = [
                *((source_id, block, block) for block in target_blocks),
                *map(dict.values, reference_requests),
            ]
            for doc_id, block, source_block in requests:
                start = source_block * block_windows
                yield doc_id, block, source_id, source_block, b" ".join(
                    words[start : start + block_windows + width - 1]
                )

    rows = iter_block_rows()
    while batch := list(islice(rows, REQUESTS_PER_ROW)):
        yield pa.record_batch(
            [*map(pa.array, zip(*batch, strict=True))], [*_LINK_COLUMNS, "words"]
        )


def _factorize_blocks(
    targets: pa.RecordBatch, width: int, block_windows: int
) -> pa.RecordBatch:
    spans = []
    for doc_id, block, members in zip(*targets.to_pydict().values(), strict=True):
        sources = [member for member in members if member["source_id"] != doc_id]
        references = [source["words"].split() for source in sources]
        for target in (
            member["words"].split()
            for member in members
            if member["source_id"] == doc_id
        ):
            for start, length, ref_idx, ref_start in factorize(
                target, references, width
            ):
                source_id, source_block, _ = sources[ref_idx].values()
                first_word = block * block_windows + start
                source_word = source_block * block_windows + ref_start
                spans.append((doc_id, first_word, length, source_id, source_word))
    return pa.record_batch(
        [*np.array(spans, np.int64).reshape(-1, len(SPAN_COLUMNS)).T], SPAN_COLUMNS
    )


def find_duplicate_spans(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
    sizing: PartitionSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Return spans (``SPAN_COLUMNS``) covering every ``width``-word window that also occurs in a lower ``doc_id``.

    Word positions are zero-based, and spans may overlap. Each span points to one occurrence in an earlier document,
    not necessarily the first. Rows with a null id or text are skipped. Rows that share an id are treated as one
    document: they never match each other, and their spans are listed together. Other columns are ignored.
    """
    docs = select_id_and_text(docs).dropna()
    block_kwargs = {"width": width, "block_windows": block_windows}
    requests = checkpoint_to_parquet(
        _build_block_requests(
            checkpoint_to_parquet(
                _find_reference_blocks(docs, width, block_windows, sizing)
            )
        )
    )

    requested_docs = docs.join(broadcast_if_small(requests), "doc_id").select(
        "doc_id", col("text").cast("binary"), "own", "lent"
    )
    blocks = requested_docs.mapInArrow(
        lambda batches: (
            block_batch
            for batch in batches
            for block_batch in _extract_blocks(batch, **block_kwargs)
        ),
        f"{_long_schema(_LINK_COLUMNS)}, words binary",
    )
    members = sort_array(
        collect_set(struct("source_id", "source_block", "words"))
    ).alias("members")
    targets = blocks.groupBy("doc_id", "block").agg(members)
    return map_batches(
        targets, partial(_factorize_blocks, **block_kwargs), _long_schema(SPAN_COLUMNS)
    )


def _remove_spans_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
    content, text_bounds = flatten_bytes(docs["text"])
    word_starts, _ = find_word_boundaries(is_word_byte(content), text_bounds)
    word_bounds = np.searchsorted(word_starts, text_bounds)
    texts = docs["text"].cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(docs), np.int64)
    for row, spans in enumerate(docs["spans"].to_pylist()):
        if spans and texts[row]:
            start, end = text_bounds[row : row + 2]
            lengths = np.diff(
                word_starts[word_bounds[row] : word_bounds[row + 1]],
                prepend=start,
                append=end,
            )
            keep_mask = np.ones(len(lengths), bool)
            for span in spans:
                keep_mask[1 + span["first_word"] :][: span["n_words"]] = False
            texts[row], n_removed[row] = content[start:end][
                np.repeat(keep_mask, lengths)
            ].tobytes(), np.sum(~keep_mask)
    text = pa.array(texts, pa.binary()).view(pa.string())
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "text": text,
            "n_words": np.diff(word_bounds),
            "n_removed": n_removed,
        }
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` and return ``doc_id``, the remaining ``text``, the original ``n_words`` and ``n_removed``.

    Words are removed with their trailing whitespace; everything else is preserved. Each input row yields one row:
    null or empty texts and rows with a null id are unchanged, and rows sharing an id have the same positions removed.
    """
    span_set = collect_set(struct("first_word", "n_words")).alias("spans")
    docs_with_spans = select_id_and_text(docs).join(
        broadcast_if_small(
            checkpoint_to_parquet(spans.groupBy("doc_id").agg(span_set))
        ),
        "doc_id",
        "left",
    )
    return map_batches(
        docs_with_spans,
        _remove_spans_batch,
        "doc_id long, text string, n_words long, n_removed long",
    )
