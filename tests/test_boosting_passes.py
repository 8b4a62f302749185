"""Tests that boosting passes stay exact without redundant transfer, split checks or aggregation. All data is synthetic."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from shelfcast.models import blocks, trees
from shelfcast.models.blocks import BLOCK_ROWS, TRAIN, Block, Node


def test_task_serializes_only_non_empty_histogram_cells():
    totals = np.zeros((2, 40, 11, 256), np.int64)
    totals[:, 3, 5, 7], totals[:, 39, 10, 255] = (2**33, -(2**60) - 1), (1, 0)
    payload = pickle.dumps(blocks.filled_cells(totals))
    assert len(payload) < 1000
    merged = blocks.add_up(
        totals[0].size,
        [pickle.loads(payload), blocks.filled_cells(0 * totals), pickle.loads(payload)],
    )
    assert np.array_equal(merged.reshape(totals.shape), 2 * totals)


def test_task_closure_is_pickled_once_across_jobs():
    class PickleCounter:
        def __reduce__(self):
            pickle_calls.append(1)
            return int, (7,)

    def task(x):
        return x + offset

    pickle_calls, offset = [], PickleCounter()
    assert [
        pickle.loads(cloudpickle.dumps(trees.pickled_once(task)))(job)
        for job in range(3)
    ] == [7, 8, 9]
    assert len(pickle_calls) == 1


@pytest.mark.parametrize("share", [0.1, 0.5])
def test_weights_are_computed_once_across_trees_for_sampled_rows_only(
    monkeypatch, share
):
    rng = np.random.default_rng(5)
    row_counts = []
    original_weights = blocks._weights
    bins = rng.integers(0, 256, (2, BLOCK_ROWS), np.uint8)
    quantized_residuals = rng.integers(-99, 99, BLOCK_ROWS)
    bins[0] = 255
    node_mask = rng.random(BLOCK_ROWS) < share
    sample_masks = node_mask & (rng.random((5, BLOCK_ROWS)) < 0.9)
    nodes = [(np.packbits(node_mask), np.packbits(mask)) for mask in sample_masks]
    monkeypatch.setattr(blocks, "_freeze_libraries", lambda: None)
    monkeypatch.setattr(
        blocks,
        "_weights",
        lambda values, unit: row_counts.append(len(values))
        or original_weights(values, unit),
    )

    train_blocks = [Block(role=TRAIN, bins=bins, residual=quantized_residuals / 4)] * 12
    ((counts, sums),) = blocks.histograms(
        lambda _: nodes, (5, 2, 256), 1 / 4, train_blocks
    )

    assert row_counts == [sample_masks.any(axis=0).sum()] * 12
    for node_index, mask in enumerate(sample_masks):
        for feature_index, values in enumerate(bins[:, mask]):
            assert np.array_equal(
                counts[node_index, feature_index],
                12 * np.bincount(values, minlength=256),
            )
            assert np.array_equal(
                sums[node_index, feature_index],
                12 * np.bincount(values, quantized_residuals[mask], 256),
            )


def test_blocks_are_clustered_by_category_and_skip_unreachable_nodes():
    row_ids = np.arange(3 * BLOCK_ROWS)
    base_columns = {
        "role": np.full(len(row_ids), TRAIN),
        "draw": row_ids,
        "residual": row_ids / 2,
    }
    batch = pa.record_batch(
        base_columns | {"lag_1": row_ids % 2 * 1.0, "sku_category": row_ids % 3}
    )
    packed = [
        pickle.loads(result["block"][0].as_py())
        for result in blocks.pack([[0.5]], 4, [batch])
    ]
    assert [set(block.bins[-1]) for block in packed] == [{0}, {1}, {2}]

    tree = [
        Node(0.0, 1, 1, None, bytes([1, 0, 1, 0])),
        Node(1.0),
        Node(0.0, 3, 0, 0),
        Node(2.0),
        Node(3.0),
    ]
    reachable = [
        [mask is not None for mask in next(blocks.route_rows_to_nodes(block, [tree]))]
        for block in packed
    ]
    assert [list(np.flatnonzero(nodes)) for nodes in reachable] == [
        [0, 1],
        [0, 2, 3, 4],
        [0, 1],
    ]


def test_node_skipping_matches_row_by_row_traversal(monkeypatch):
    def find_leaf(row, tree) -> Node:
        node = tree[0]
        while node.left is not None:
            value = row[node.input_no]
            goes_left = (
                node.is_left_category[value]
                if node.is_left_category
                else value <= node.last_left_bin
            )
            node = tree[node.left + (not goes_left)]
        return node

    def make_random_split(left: int) -> Node:
        if (feature_index := int(rng.integers(3))) == 2:
            return Node(0.0, left, feature_index, None, (rng.random(8) < 0.5).tobytes())
        return Node(0.0, left, feature_index, int(rng.integers(8)))

    rng = np.random.default_rng(9)
    forest = [
        [*map(make_random_split, range(1, 15, 2)), *map(Node, rng.random(8))]
        for _ in range(40)
    ]
    categories = rng.integers(0, 7, 301)
    bins = np.array(
        [categories + rng.integers(0, 2, 301), rng.integers(0, 8, 301), categories],
        np.uint8,
    )
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 30)
    for tree in forest:
        assert list(blocks.sum_tree_predictions(bins, 8, [tree])) == [
            find_leaf(row, tree).step for row in bins.T
        ]


def test_scoring_clusters_blocks_by_category_and_preserves_row_order(monkeypatch):
    seen = []
    original_steps = blocks._steps
    categories = np.arange(4 * BLOCK_ROWS + 1) % 4
    monkeypatch.setattr(
        blocks,
        "_steps",
        lambda block, forest: seen.append(set(block.bins[0]))
        or original_steps(block, forest),
    )
    monkeypatch.setattr(trees.F, "arrow_udf", lambda func, _: func)
    tree = [Node(0.0, 1, 0, None, bytes([1, 0, 1, 0])), Node(0.0), Node(1.0)]
    batches = (
        (pa.array(categories[start : start + 255]),)
        for start in range(0, len(categories), 255)
    )

    scores = np.concatenate(
        list(trees.TreeEnsemble([tree, tree], [], 4).output([batches]))
    )

    assert np.array_equal(scores, 2 * (categories % 2))
    assert seen == [{0}, {1}, {2}, {3}, {0}]
