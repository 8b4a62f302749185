"""Histogram-based regression trees, with one Spark job per level to aggregate over all rows.

Only histograms are collected to the driver, and their size is independent of the row count. They hold integers, so
the trees are deterministic regardless of partitioning and summation order.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfcast.models.blocks import (
    BLOCK_ROWS,
    COUNT_BITS,
    Edges,
    Node,
    Sample,
    Selection,
    Tree,
    add_up,
    trees_to_tuples,
    filled_cells,
    histograms,
    in_nodes,
    to_bins,
    sum_tree_predictions,
)

# Maximum number of partition histograms merged by a single task or by the driver.
FAN_IN = 64
# A scoring batch spans several blocks, so that each block holds SKUs of similar demand and visits few nodes.
SCORED_TOGETHER = 4 * BLOCK_ROWS

NODE_COLUMNS = """tree_no int, node_no int, step double, left int, input_no int, last_left_bin int,
    is_left_category binary, gain double"""


def compute_residual_scale(n_rows: int, mean_square: float) -> float:
    """Return a quantization step at which a block's residual sum cannot overflow, even with 8x the total error.

    The step is a power of two, so integer sales quantities are summed without rounding.
    """
    max_sum = 8 * math.sqrt(min(n_rows, BLOCK_ROWS) * n_rows * mean_square)
    return 2.0 ** (math.frexp(max_sum)[1] - (63 - COUNT_BITS))


class _PickledPayload(NamedTuple):
    function: Callable
    code: bytes

    def __call__(self, *args):
        return self.function(*args)

    def __reduce__(self):
        return pickle.loads, (self.code,)


@cache
def pickled_once(function: Callable) -> Callable:
    """Cache the pickled ``function`` to avoid reserializing it and its dependencies for every short job."""
    return _PickledPayload(function, cloudpickle.dumps(function))


@dataclass(frozen=True)
class TreeLearner:
    """Fits several trees in shared Spark jobs, each on its own subsample of rows and features."""

    n_inputs: int
    inputs_per_tree: int
    n_bins: int
    depth: int
    min_leaf_rows: int
    learning_rate: float
    row_share: float
    unit: float
    seed: int

    def bag(self, first_round: int) -> Sample:
        """Return the seed and fraction of a pass's row sample, from which each of its trees subsamples."""
        return Random(f"{self.seed} pass {first_round}").getrandbits(32), self.row_share

    def fit(self, blocks: RDD, n_trees: int, first_round: int) -> list[Tree]:
        """Fit ``n_trees`` trees, aggregating only the smaller child and deriving its sibling by histogram subtraction."""
        bag, trees = self.bag(first_round), [[Node(0.0)]] * n_trees
        rngs = [
            Random(f"{self.seed} tree {first_round + tree_no}")
            for tree_no in range(n_trees)
        ]
        samples = [(rng.getrandbits(32), self.row_share) for rng in rngs]
        features = [
            sorted(rng.sample(range(self.n_inputs), self.inputs_per_tree))
            for rng in rngs
        ]

        def aggregate_histograms(node_keys: list[tuple[int, int]]) -> np.ndarray:
            select_rows = partial(
                pickled_once(in_nodes), trees_to_tuples(trees), bag, samples, node_keys
            )
            return self._histograms(blocks, select_rows, len(node_keys))

        roots = [(tree_no, 0) for tree_no in range(n_trees)]
        frontier = dict(zip(roots, aggregate_histograms(roots), strict=True))
        trees = [
            [self._leaf(*root[:, features[tree_no][0]].sum(axis=1))]
            for (tree_no, _), root in frontier.items()
        ]
        for level in range(1, self.depth + 1):
            splits = [
                (tree_no, *children, histogram)
                for (tree_no, node_no), histogram in frontier.items()
                if (
                    children := self._split(
                        trees[tree_no], node_no, histogram, features[tree_no]
                    )
                )
            ]
            if not splits or level == self.depth:
                break
            node_keys, frontier = [
                (tree_no, smaller) for tree_no, smaller, _, _ in splits
            ], {}
            for (tree_no, smaller, larger, parent), histogram in zip(
                splits, aggregate_histograms(node_keys), strict=True
            ):
                frontier |= {
                    (tree_no, smaller): histogram,
                    (tree_no, larger): parent - histogram,
                }
        return trees

    def _histograms(
        self, blocks: RDD, select_rows: Selection, count: int
    ) -> np.ndarray:
        shape = (count, self.n_inputs, self.n_bins)
        merge = partial(add_up, math.prod(shape))
        partition_histograms = blocks.mapPartitions(
            partial(pickled_once(histograms), select_rows, shape, self.unit)
        )
        cells = partition_histograms.map(pickled_once(filled_cells))
        stages = math.ceil(math.log(blocks.getNumPartitions(), FAN_IN))
        parts = (
            [cells.treeReduce(lambda *pair: filled_cells(merge(pair)), stages)]
            if stages > 1
            else cells.collect()
        )
        return merge(parts).reshape(2, *shape).swapaxes(0, 1)

    def _leaf(self, n_rows: int, residual_sum: int) -> Node:
        return Node(
            float(self.learning_rate * self.unit * residual_sum / max(n_rows, 1))
        )

    def _split(
        self, tree: Tree, node_no: int, histogram: np.ndarray, features: list[int]
    ) -> tuple[int, int] | None:
        """Apply a leaf's best split and return the (smaller, larger) child indices, or None if it cannot be split.

        The optimal categorical split is a threshold on the categories sorted by mean residual (Fisher, 1958).
        """
        ordered = histogram.take(features, axis=1)
        category_feature = self.n_inputs - 1
        if features[-1] == category_feature:
            counts, sums = ordered[:, -1]
            order = np.argsort(
                np.where(counts > 0, sums / np.maximum(counts, 1), np.inf),
                kind="stable",
            )
            ordered[:, -1] = ordered[:, -1, order]
        left = ordered.cumsum(axis=2)
        right = left[:, :, -1:] - left
        (n_left, sum_left), (n_right, sum_right) = left.astype(float), right.astype(
            float
        )
        gains = (
            np.square(
                sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
            )
            * n_left
            * n_right
        )
        gains[np.minimum(n_left, n_right) < self.min_leaf_rows] = 0
        feature_idx, split_bin = divmod(int(gains.argmax()), self.n_bins)
        if not gains[feature_idx, split_bin]:
            return None
        left = left[:, feature_idx, split_bin]
        right = right[:, feature_idx, split_bin]
        left_no = len(tree)
        rule = (
            (None, (order.argsort() <= split_bin).tobytes())
            if features[feature_idx] == category_feature
            else (split_bin, None)
        )
        gain = float(
            gains[feature_idx, split_bin] / (left[0] + right[0]) * self.unit**2
        )
        tree[node_no] = Node(
            tree[node_no].step, left_no, features[feature_idx], *rule, gain
        )
        tree += self._leaf(*left), self._leaf(*right)
        return (left_no, left_no + 1) if left[0] <= right[0] else (left_no + 1, left_no)


class TreeEnsemble(NamedTuple):
    """An additive tree ensemble, with the bin ``edges`` of each numeric feature that its splits refer to."""

    members: Sequence[Tree]
    edges: Edges
    n_bins: int

    def output(self, feature_cols: Sequence[Column]) -> Column:
        """Return the sum of the tree predictions. Arrow batches are combined to amortize the per-node overhead."""
        trees = trees_to_tuples(self.members)
        edges = self.edges
        n_bins = self.n_bins

        def predict_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            buffer = []
            for columns in batches:
                buffer.append(to_bins(columns, edges, n_bins))
                if sum(bins.shape[1] for bins in buffer) >= SCORED_TOGETHER:
                    yield pa.array(
                        sum_tree_predictions(np.hstack(buffer), n_bins, trees)
                    )
                    buffer = []
            if buffer:
                yield pa.array(sum_tree_predictions(np.hstack(buffer), n_bins, trees))

        return arrow_udf(predict_batches, "double")(*feature_cols)

    def nodes(self, spark: SparkSession) -> DataFrame:
        rows = [
            (tree_no, node_no, *node)
            for tree_no, tree in enumerate(self.members)
            for node_no, node in enumerate(tree)
        ]
        return spark.createDataFrame(rows, NODE_COLUMNS)


def build_trees_from_nodes(nodes: DataFrame) -> list[Tree]:
    """Rebuild trees from the output of ``TreeEnsemble.nodes``."""
    trees: dict[int, Tree] = {}
    for tree_no, _, *node in sorted(nodes.collect()):
        trees.setdefault(tree_no, []).append(Node(*node))
    return list(trees.values())
