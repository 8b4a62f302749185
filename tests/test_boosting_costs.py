"""Tests for low task overhead and exact histograms when shared rows are aggregated once. All data is synthetic."""

from __future__ import annotations

import gc

import numpy as np
import pytest
from shelfcast.models import blocks, boosting
from shelfcast.models.blocks import TRAIN, Block, Node, histograms, sum_tree_predictions
from shelfcast.models.boosting import BoostingSettings, fit_rounds
from shelfcast.models.trees import TreeLearner
from tests.test_boosting_at_scale import create_sales_df

SINGLE_STUMP_SETTINGS = BoostingSettings(max_rounds=1, max_leaves=2)


@pytest.fixture
def tasks_per_pass(monkeypatch) -> list[int]:
    counts, original_fit = [], TreeLearner.fit
    monkeypatch.setattr(
        TreeLearner,
        "fit",
        lambda *args: counts.append(args[1].getNumPartitions()) or original_fit(*args),
    )
    return counts


@pytest.fixture
def thawed():
    gc.unfreeze()
    yield
    gc.unfreeze()


def test_checkpoint_input_splits_do_not_increase_task_count(
    spark, tasks_per_pass, monkeypatch
):
    original_pickle_file = spark.sparkContext.pickleFile
    monkeypatch.setattr(
        spark.sparkContext,
        "pickleFile",
        lambda path, minPartitions: original_pickle_file(path, 6),
    )
    fit_rounds(create_sales_df(spark), 1, SINGLE_STUMP_SETTINGS)
    assert tasks_per_pass == [1]


def test_task_excludes_library_objects_from_garbage_collection(thawed):
    tracked_before = len(gc.get_objects())
    histograms(list, (1, 1, 2), 1.0, [])
    assert len(gc.get_objects()) < tracked_before / 100


@pytest.mark.parametrize("n_rows", [1, 13, blocks.BLOCK_ROWS])
def test_histograms_are_exact_for_overlapping_nodes(thawed, n_rows):
    rng = np.random.default_rng(3)
    quantization_step = 2.0**-10
    block = Block(
        role=TRAIN,
        bins=rng.integers(0, 8, (3, n_rows), np.uint8),
        residual=rng.normal(0, 9, n_rows),
    )
    random_values = rng.random(n_rows)
    node_masks = [
        random_values < threshold
        for threshold in (0.9, 0.9, 0.88, 0.3, 0.3, 0.31, 0.01, 0)
    ]
    sample_masks = [mask & (rng.random(n_rows) < 0.9) for mask in node_masks]
    nodes = [
        (np.packbits(mask), np.packbits(sample_mask))
        for mask, sample_mask in zip(node_masks, sample_masks, strict=True)
    ]

    ((counts, sums),) = histograms(
        lambda _: nodes, (len(nodes), 3, 8), quantization_step, [block, block]
    )

    quantized_residuals = np.rint(block.residual / quantization_step)
    for node_index, mask in enumerate(sample_masks):
        for feature_index, bins in enumerate(block.bins[:, mask]):
            assert list(counts[node_index, feature_index]) == list(
                2 * np.bincount(bins, minlength=8)
            )
            assert list(sums[node_index, feature_index]) == list(
                2 * np.bincount(bins, quantized_residuals[mask], 8)
            )


def test_tree_deeper_than_eight_levels_routes_rows_to_correct_leaves():
    tree = []
    for threshold in range(10):
        tree += Node(0.0, 2 * threshold + 1, 0, threshold), Node(float(threshold))
    bins = np.array([range(11), [0] * 11], np.uint8)
    assert list(sum_tree_predictions(bins, 16, [[*tree, Node(10.0)], [Node(0.5)]])) == [
        i + 0.5 for i in range(11)
    ]


@pytest.mark.parametrize(
    ("n_rows", "side_by_side", "tasks"),
    [(1000, 1, 1), (27_000_000, 1, 12), (160_000_000, 1, 48), (27_000_000, 8, 9)],
)
def test_task_count_limits_scheduling_waves_and_rows_per_task(
    n_rows, side_by_side, tasks
):
    assert boosting._task_count(n_rows, 12, side_by_side) == tasks
