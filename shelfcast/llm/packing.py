"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the sequence length are split, and no tokens are dropped. Each task packs its own
documents in size-bounded pools, avoiding a shuffle; a pool of thousands of documents needs almost no padding.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    list_offsets,
    to_list_array,
    parent_indices,
    run_offsets,
    segment_sums,
)
from shelfcast.llm.batches import map_batches
from shelfcast.llm.bpe import CORPUS_BYTES, Vocabulary, encode_texts
from shelfcast.llm.tables import select_id_and_text
from shelfcast.sources.filesystem import escape_glob

POOL_BYTES = 12 << 20
SEQUENCE_SCHEMA = """n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<long>, doc_offsets array<long>"""


class SequenceLayout(NamedTuple):
    """``end_id`` is the end-of-document and padding token. It must be the largest id, as it determines the dtype."""

    end_id: int
    length: int = 2048

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if max(self.end_id, self.length - 1) < 1 << 16 else "<u4")


class CapacityTree:
    """A segment tree indexed by remaining bin capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int) -> None:
        self.first_leaf = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.first_leaf)
        self.bins = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self.bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and remaining capacity. Ties go to the last added."""
        if self.largest[1] < size:
            return None
        node = 1
        while node < self.first_leaf:
            node = 2 * node + (self.largest[2 * node] < size)
        remaining = node - self.first_leaf
        bin_id = self.bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self.first_leaf + remaining
        self.largest[node] = remaining if self.bins[remaining] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. Sizes must be 1 to ``capacity``; equal sizes are placed in input order."""
    tree = CapacityTree(capacity)
    bins = np.empty(len(sizes), np.int64)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, remaining = tree.take_tightest(size) or (n_bins, capacity)
        tree.add(bin_id, remaining - size)
        bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
    return bins


def _serialize_matrix_rows(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def _pack_pool(docs: pa.RecordBatch, layout: SequenceLayout) -> pa.RecordBatch:
    ids = docs["ids"].flatten().to_numpy()
    id_bounds = list_offsets(docs["ids"])
    if ids.size and not 0 <= ids.min() <= ids.max() < layout.end_id:
        raise ValueError(
            f"Token ids must be at least 0 and below the end id {layout.end_id}"
        )
    tokens = np.insert(ids.astype(layout.id_type), id_bounds[1:], layout.end_id)
    doc_bounds = id_bounds + np.arange(len(id_bounds))

    segment_bounds = lengths_to_offsets(-(-np.diff(doc_bounds) // layout.length))
    rows = parent_indices(segment_bounds)
    offsets = (np.arange(len(rows)) - segment_bounds[rows]) * layout.length
    sizes = np.minimum(np.diff(doc_bounds)[rows] - offsets, layout.length)
    bins = best_fit_decreasing(sizes, layout.length)
    order = np.lexsort([-sizes, bins])
    rows = rows[order]
    offsets = offsets[order]
    sizes = sizes[order]
    bins = bins[order]
    bin_bounds = run_offsets(bins)
    ends = np.cumsum(sizes) - lengths_to_offsets(sizes)[bin_bounds[bins]]

    input_ids = np.full(
        (len(bin_bounds) - 1, layout.length), layout.end_id, layout.id_type
    )
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(layout.length, dtype=layout.id_type)
    for bin_id, end, size, start in np.stack(
        [bins, ends, sizes, doc_bounds[rows] + offsets], axis=1
    ).tolist():
        input_ids[bin_id, end - size : end] = tokens[start : start + size]
        position_ids[bin_id, end - size : end] = position_range[:size]
    cu_seqlens = np.insert(ends, bin_bounds[:-1], 0).astype(np.int32)
    return pa.record_batch(
        {
            "n_tokens": segment_sums(sizes, bin_bounds).astype(np.int32),
            "input_ids": _serialize_matrix_rows(input_ids),
            "position_ids": _serialize_matrix_rows(position_ids),
            "cu_seqlens": to_list_array(
                cu_seqlens, bin_bounds + np.arange(len(bin_bounds))
            ),
            "doc_ids": to_list_array(docs["doc_id"].take(rows), bin_bounds),
            "doc_offsets": to_list_array(offsets, bin_bounds),
        }
    )


def pack(
    encoded_df: DataFrame, layout: SequenceLayout, pool_bytes: int = POOL_BYTES
) -> DataFrame:
    """Pack the token ``ids`` of each ``doc_id`` and return one ``SEQUENCE_SCHEMA`` row per sequence.

    ``input_ids`` and ``position_ids`` each hold ``layout.length`` little-endian integers of ``layout.id_type``.
    Positions restart with each segment and are 0 in the padding. ``cu_seqlens`` holds the cumulative segment
    lengths starting at 0, and ``doc_ids`` and ``doc_offsets`` identify the source of each segment.

    Every row is packed, even with a null or duplicate ``doc_id``; null or empty ``ids`` yield only the end token.
    Which documents share a sequence depends on the input partitioning. Other columns are ignored.
    """
    docs = encoded_df.select(col("doc_id").cast("long"), "ids")
    return map_batches(
        docs, partial(_pack_pool, layout=layout), SEQUENCE_SCHEMA, pool_bytes
    )


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    layout: SequenceLayout,
    pool_bytes: int = CORPUS_BYTES,
) -> DataFrame:
    """Like ``pack``, but tokenize raw text in the same pass so the intermediate token ids stay in task memory."""

    def tokenize_and_pack(pool: pa.RecordBatch) -> pa.RecordBatch:
        return _pack_pool(
            pool.append_column("ids", encode_texts(pool["text"], vocabulary)), layout
        )

    return map_batches(
        select_id_and_text(docs), tokenize_and_pack, SEQUENCE_SCHEMA, pool_bytes
    )


def write_packed(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write sequences as Parquet shards to a new ``output_dir`` and return a DataFrame that reads them back.

    Spark commits each task's file atomically, so a lost executor leaves no partial shard.
    """
    sequences.write.parquet(output_dir, compression="zstd")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(
        escape_glob(output_dir)
    )


def read_shard(
    path: str, layout: SequenceLayout
) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Read a shard's token id matrix, position matrix and cumulative segment lengths, for training without Spark."""
    shard = pq.read_table(path, columns=["input_ids", "position_ids", "cu_seqlens"])
    input_ids, position_ids = (
        flatten_bytes(shard[name].cast(pa.large_binary()).combine_chunks())[0].view(
            layout.id_type
        )
        for name in ("input_ids", "position_ids")
    )
    return (
        input_ids.reshape(-1, layout.length),
        position_ids.reshape(-1, layout.length),
        shard["cu_seqlens"].to_pylist(),
    )
