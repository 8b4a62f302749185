"""Executor-side operations on blocks of rows with binned features.

Rows in a block are sorted by SKU category (the last feature), so a categorical split selects contiguous runs of rows.
A task's blocks follow the same order, so each holds SKUs with similar demand and skips the many nodes they never reach.
Row sets are stored as bitsets so that those of all nodes fit in the CPU cache alongside the block.
"""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from types import SimpleNamespace as Block
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TRAIN, HIDDEN, VALID = ROLES = range(3)

# Pack the row count into the low bits and the residual sum into the high bits, so one 64-bit addition updates both.
COUNT_BITS = 16
BLOCK_ROWS = 2**COUNT_BITS - 1

# Aggregate nodes in groups of this size when that saves enough row updates to justify a cell per node combination.
NODES_PER_GROUP = 5
MIN_SPARED_ROWS = 5_000
ROWS_PER_ADDITION = 16_384
# More GC-tracked objects than this means the worker has imported libraries; no task here allocates that many.
LIBRARY_OBJECTS = 20_000
# Just below the upper limit of glibc's dynamic mmap threshold.
REUSED_BYTES = 30 * 2**20

Edges = Sequence[Sequence[float]]
# A salt and a sampling fraction. The sampled rows do not depend on partitioning.
Sample = tuple[int, float]
# Sparse histograms: the flat indices, counts and sums of the non-empty cells.
FilledCells = tuple[np.ndarray, np.ndarray, np.ndarray]
# For each node that needs a histogram: the rows that reach it, and the subset sampled by both its pass and its tree.
# Both are None if no row in the block reaches the node.
Selection = Callable[[Block], Iterable[tuple[np.ndarray | None, np.ndarray | None]]]


class Node(NamedTuple):
    """A leaf, or a split with children ``left`` and ``left + 1``. ``gain`` is the reduction in squared error."""

    step: float
    left: int | None = None
    input_no: int | None = None
    last_left_bin: int | None = None
    is_left_category: bytes | None = None
    gain: float | None = None


Tree = list[Node]


def trees_to_tuples(trees: Iterable[Tree]) -> list[list[tuple]]:
    """Convert nodes to plain tuples for tasks, as serializing their class would cost more than the trees do."""
    return [list(map(tuple, tree)) for tree in trees]


def in_sample(block: Block, sample: Sample) -> np.ndarray:
    salt, fraction = sample
    return block.draw * np.uint32(salt | 1) <= int(fraction * (2**32 - 1))


def to_bins(features: Sequence[pa.Array], edges: Edges, n_bins: int) -> np.ndarray:
    """Return bin indices with one row per feature. The last feature, the category, is used as its own bin index."""
    *numeric_features, categories = (values.to_numpy() for values in features)
    return np.array(
        [*map(np.searchsorted, edges, numeric_features), categories],
        np.min_scalar_type(n_bins - 1),
    )


def _build_blocks(
    bins: np.ndarray, row_indices: np.ndarray, n_bins: int, **columns: np.ndarray
) -> Iterator[Block]:
    sorted_rows = row_indices[np.argsort(bins[-1, row_indices], kind="stable")]
    for start in range(0, len(row_indices), BLOCK_ROWS):
        chunk = sorted_rows[start : start + BLOCK_ROWS]
        block = Block(
            bins=bins.take(chunk, axis=1),
            **{name: values[chunk] for name, values in columns.items()},
        )
        block.runs = np.bincount(block.bins[-1], minlength=n_bins)
        block.ranges = list(
            zip(
                block.bins.min(axis=1).tolist(),
                block.bins.max(axis=1).tolist(),
                strict=True,
            )
        )
        yield block


def pack(
    edges: Edges, n_bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert a partition of ``role``, ``draw``, ``residual`` and feature columns into pickled single-role blocks."""
    binned_batches = [
        (
            *(values.to_numpy() for values in batch.columns[:3]),
            to_bins(batch.columns[3:], edges, n_bins),
        )
        for batch in batches
    ]
    if not binned_batches:
        return
    roles, draw, residual, bins = (
        np.concatenate(parts, axis=-1) for parts in zip(*binned_batches, strict=True)
    )
    draw = (draw >> 32).astype(np.uint32)
    for role in ROLES:
        for block in _build_blocks(
            bins, np.flatnonzero(roles == role), n_bins, draw=draw, residual=residual
        ):
            block.role, block.squares = role, np.empty((0, 4))
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def route_rows_to_nodes(
    block: Block, trees: Iterable[Tree]
) -> Iterator[list[np.ndarray | None]]:
    """Yield each tree's row bitsets per node (None if unreached). Numeric split results are cached across trees."""
    root_bitset = np.packbits(np.ones(block.bins.shape[1], bool))
    split_cache = {}

    def split_rows(
        bitset: np.ndarray,
        feature_index: int,
        last_left_bin: int | None,
        is_left_category: bytes | None,
    ) -> list:
        min_bin, max_bin = block.ranges[feature_index]
        if is_left_category is not None:
            if len(set(is_left_category[min_bin : max_bin + 1])) == 1:
                return [bitset, None] if is_left_category[min_bin] else [None, bitset]
            left_bitset = bitset & np.packbits(
                np.frombuffer(is_left_category, bool).repeat(block.runs)
            )
        else:
            if not min_bin <= last_left_bin < max_bin:
                return [bitset, None] if min_bin <= last_left_bin else [None, bitset]
            if (split_key := (feature_index, last_left_bin)) not in split_cache:
                split_cache[split_key] = np.packbits(
                    block.bins[feature_index] <= last_left_bin
                )
            left_bitset = bitset & split_cache[split_key]
        return [
            child if np.count_nonzero(child) else None
            for child in (left_bitset, bitset ^ left_bitset)
        ]

    for tree in trees:
        node_bitsets = [root_bitset] + [None] * (len(tree) - 1)
        for node_index, (
            _,
            left,
            feature_index,
            last_left_bin,
            is_left_category,
            _,
        ) in enumerate(tree):
            if left is not None and node_bitsets[node_index] is not None:
                node_bitsets[left : left + 2] = split_rows(
                    node_bitsets[node_index],
                    feature_index,
                    last_left_bin,
                    is_left_category,
                )
        yield node_bitsets


def in_nodes(
    trees: Sequence[Tree],
    bag: Sample,
    samples: Sequence[Sample],
    wanted: Sequence[tuple[int, int]],
    block: Block,
) -> Iterator[tuple[np.ndarray | None, np.ndarray | None]]:
    """Yield the ``Selection`` bitsets for the ``wanted`` nodes, given as (tree index, node index) pairs."""
    node_bitsets = list(route_rows_to_nodes(block, trees))
    get_sample_bitset = cache(lambda sample: np.packbits(in_sample(block, sample)))
    for tree_index, node_index in wanted:
        bitset = node_bitsets[tree_index][node_index]
        yield bitset, (
            None
            if bitset is None
            else bitset
            & get_sample_bitset(bag)
            & get_sample_bitset(samples[tree_index])
        )


def _steps(block: Block, trees: Sequence[Tree]) -> Iterator[np.ndarray | float]:
    """Yield each tree's per-row predictions, or a scalar if all rows reach the same leaf.

    A row's path is encoded with one bit per split that separates the block's rows, set when the row goes right.
    """
    n_rows = block.bins.shape[1]
    for tree, node_bitsets in zip(
        trees, route_rows_to_nodes(block, trees), strict=True
    ):
        stack = [(0, 0, 0)]
        right_bitsets = {}
        leaf_values = {}
        while stack:
            node_index, level, path = stack.pop()
            value, left = tree[node_index][:2]
            if left is None:
                leaf_values[path] = value
            elif node_bitsets[left] is None or node_bitsets[left + 1] is None:
                stack.append((left + (node_bitsets[left] is None), level, path))
            else:
                stack += (left, level + 1, path), (left + 1, level + 1, path + 2**level)
                right_bitsets[level] = (
                    right_bitsets.get(level, 0) | node_bitsets[left + 1]
                )
        if not right_bitsets:
            yield leaf_values[0]
            continue
        value_by_path = np.zeros(2 ** len(right_bitsets))
        value_by_path[list(leaf_values)] = list(leaf_values.values())
        paths = np.zeros(n_rows, np.min_scalar_type(len(value_by_path) - 1))
        for level in sorted(right_bitsets, reverse=True):
            paths += paths
            paths += np.unpackbits(right_bitsets[level], count=n_rows)
        yield value_by_path.take(paths, mode="wrap")


def sum_tree_predictions(
    bins: np.ndarray, n_bins: int, trees: Sequence[Tree]
) -> np.ndarray:
    """Return the sum of all tree predictions for each row."""
    _reuse_freed_memory()
    row_indices = np.arange(bins.shape[1])
    total = np.empty(bins.shape[1])
    for block in _build_blocks(bins, row_indices, n_bins, place=row_indices):
        block_total = np.zeros(len(block.place))
        for predictions in _steps(block, trees):
            block_total += predictions
        total[block.place] = block_total
    return total


def _weights(residual: np.ndarray, unit: float) -> np.ndarray:
    """Quantize residuals to multiples of ``unit`` and pack each into the high bits, with a count of 1 in the low bits.

    Adding the large float constant rounds each residual into the low bits of the mantissa.
    """
    weights = (residual + 1.5 * 2**52 * unit).view(np.int64)
    weights <<= COUNT_BITS
    weights += 1
    return weights


def _unpack_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bitset's row count and the concatenated row indices. Most bytes are zero and are skipped."""
    nonzero_bytes = np.flatnonzero(bitsets != 0)
    set_bits = np.flatnonzero(np.unpackbits(bitsets.take(nonzero_bytes)).view(bool))
    bit_indices = (nonzero_bytes << 3).take(set_bits >> 3) + (set_bits & 7)
    bitset_offsets = 8 * bitsets.shape[1] * np.arange(len(bitsets) + 1)
    row_counts = np.diff(bit_indices.searchsorted(bitset_offsets))
    return row_counts, bit_indices - bitset_offsets[:-1].repeat(row_counts)


def _accumulate_per_node(
    packed_hist: np.ndarray, block: Block, unit: float, bitsets: dict[int, np.ndarray]
) -> None:
    """Add each node's row weights to ``packed_hist``, which is indexed by feature, node and bin."""
    row_counts, row_indices = _unpack_bitsets(np.array(list(bitsets.values())))
    cell_offsets = (
        (np.array(list(bitsets)) * packed_hist.shape[2])
        .astype(np.min_scalar_type(packed_hist[0].size))
        .repeat(row_counts)
    )
    for start in range(0, len(row_indices), ROWS_PER_ADDITION):
        chunk_rows, chunk_offsets = (
            values[start : start + ROWS_PER_ADDITION]
            for values in (row_indices, cell_offsets)
        )
        weights = _weights(block.residual.take(chunk_rows, mode="wrap"), unit)
        for feature_hist, bins in zip(
            packed_hist, block.bins.take(chunk_rows, axis=1, mode="wrap"), strict=True
        ):
            np.add.at(feature_hist.ravel(), chunk_offsets + bins, weights)


def _accumulate_per_combination(
    packed_hist: np.ndarray, block: Block, unit: float, bitsets: dict[int, np.ndarray]
) -> None:
    """Like ``_accumulate_per_node``, but add each row only once, to the cell for its combination of nodes."""
    features, residual, n_bins = block.bins, block.residual, packed_hist.shape[2]
    cell_offsets = np.zeros(len(residual), np.min_scalar_type(n_bins << len(bitsets)))
    for bitset in bitsets.values():
        cell_offsets += cell_offsets
        cell_offsets += np.unpackbits(bitset, count=len(cell_offsets))
    if 3 * np.count_nonzero(cell_offsets) < 2 * len(cell_offsets):
        row_indices = np.flatnonzero(cell_offsets != 0)
        features, residual, cell_offsets = (
            values.take(row_indices, axis=-1, mode="wrap")
            for values in (features, residual, cell_offsets)
        )
    cell_offsets *= n_bins
    weights = _weights(residual, unit)
    combination_hist = np.zeros((len(features), 2 ** len(bitsets), n_bins), np.int64)
    for feature_hist, bins in zip(combination_hist, features, strict=True):
        np.add.at(feature_hist.ravel(), cell_offsets + bins, weights)
    for node in bitsets:
        half = combination_hist.shape[1] // 2
        combination_hist, in_node_hist = (
            combination_hist[:, :half],
            combination_hist[:, half:],
        )
        packed_hist[:, node] += in_node_hist.sum(axis=1)
        combination_hist += in_node_hist


def _popcount(bitset: np.ndarray) -> int:
    return np.count_nonzero(np.unpackbits(bitset))


def _accumulate_block(
    packed_hist: np.ndarray,
    block: Block,
    unit: float,
    bitsets: dict[int, np.ndarray],
    row_counts: np.ndarray,
) -> None:
    """Add a block to the histograms, aggregating heavily overlapping nodes together.

    Nodes with nearly the same rows have similar row counts, so candidate groups are formed in row count order.
    """
    pending = sorted(bitsets, key=row_counts.item, reverse=True)
    ungrouped = {}
    while pending:
        group = {node: bitsets[node] for node in pending[:NODES_PER_GROUP]}
        max_union_size = sum(map(row_counts.item, group)) - MIN_SPARED_ROWS
        if (
            row_counts[pending[0]] <= max_union_size
            and _popcount(reduce(np.bitwise_or, group.values())) <= max_union_size
        ):
            _accumulate_per_combination(packed_hist, block, unit, group)
            del pending[:NODES_PER_GROUP]
        else:
            node = pending.pop(0)
            ungrouped[node] = bitsets[node]
    if ungrouped:
        _accumulate_per_node(packed_hist, block, unit, ungrouped)


def _freeze_libraries() -> None:
    """Exclude imported library objects from garbage collection.

    Workers run the collector after every task, and scanning all those objects takes longer than a short task.
    """
    if len(gc.get_objects()) > LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()


def _reuse_freed_memory() -> None:
    """Stop the allocator from releasing each block's memory to the OS and then page-faulting it back in.

    The allocator retains up to twice the largest freed buffer. This buffer is never written to, so it costs nothing.
    """
    np.empty(REUSED_BYTES, np.uint8)


def histograms(
    select: Selection, shape: tuple[int, ...], unit: float, blocks: Iterable[Block]
) -> list[np.ndarray]:
    """Compute the sampled row count and residual sum (in multiples of ``unit``) per selected node, feature and bin.

    Trees in the same pass fit the same residuals, so many nodes share most of their rows, which are aggregated only
    once. A node's packed counts and sums are flushed only when more rows could overflow them, and at the end.
    """
    _freeze_libraries()
    _reuse_freed_memory()
    n_nodes, n_features, n_bins = shape
    counts, sums = totals = np.zeros((2, *shape), np.int64)
    packed_hist, buffered_counts = np.zeros(
        (n_features, n_nodes, n_bins), np.int64
    ), np.zeros(n_nodes, np.int64)

    def flush_nodes(needs_flush: np.ndarray) -> None:
        for node in np.flatnonzero(needs_flush):
            counts[node] += packed_hist[:, node] & BLOCK_ROWS
            sums[node] += packed_hist[:, node] >> COUNT_BITS
            packed_hist[:, node] = buffered_counts[node] = 0

    for block in blocks:
        if block.role == VALID:
            continue
        bitsets = {
            node: sampled
            for node, (_, sampled) in enumerate(select(block))
            if sampled is not None
        }
        row_counts = np.array(
            [
                _popcount(bitsets[node]) if node in bitsets else 0
                for node in range(n_nodes)
            ]
        )
        flush_nodes(buffered_counts + row_counts > BLOCK_ROWS)
        _accumulate_block(packed_hist, block, unit, bitsets, row_counts)
        buffered_counts += row_counts
    flush_nodes(buffered_counts > 0)
    return [totals]


def filled_cells(totals: np.ndarray) -> FilledCells:
    """Convert histograms to the sparse format used for task results. Most cells of non-root nodes are empty."""
    counts, sums = totals.reshape(2, -1)
    indices = np.flatnonzero(counts != 0)
    return (
        indices.astype(np.uint32),
        counts[indices].astype(np.min_scalar_type(counts.max())),
        sums[indices],
    )


def add_up(n_cells: int, parts: Iterable[FilledCells]) -> np.ndarray:
    """Merge sparse partial histograms into dense counts and sums."""
    counts, sums = totals = np.zeros((2, n_cells), np.int64)
    for indices, partial_counts, partial_sums in parts:
        np.add.at(counts, indices, partial_counts.astype(np.int64))
        np.add.at(sums, indices, partial_sums.view(np.int64))
    return totals


def _sum_of_squares(values: np.ndarray) -> float:
    return np.einsum("i,i", values, values)


def corrected(trees: Sequence[Tree], bag: Sample, block: Block) -> Block:
    """Return a new block with the trees' predictions subtracted from its residuals.

    Each tree appends a row of squared errors to ``squares``: training, validation, and out-of-bag (training rows
    outside ``bag``) before and after applying the tree.
    """
    residual = block.residual.copy()
    squared_errors = np.zeros((len(trees), 4))
    oob_indices = np.flatnonzero(~in_sample(block, bag))
    oob_sse_before = _sum_of_squares(residual.take(oob_indices))
    for predictions, tree_errors in zip(
        _steps(block, trees), squared_errors, strict=True
    ):
        residual -= predictions
        if block.role == TRAIN:
            oob_sse_after = _sum_of_squares(residual.take(oob_indices))
            tree_errors[:], oob_sse_before = (
                _sum_of_squares(residual),
                0,
                oob_sse_before,
                oob_sse_after,
            ), oob_sse_after
        elif block.role == VALID:
            tree_errors[1] = _sum_of_squares(residual)
    return Block(
        **vars(block)
        | {"residual": residual, "squares": np.vstack([block.squares, squared_errors])}
    )
