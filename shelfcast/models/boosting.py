"""A global gradient-boosted model for all SKUs. Each round fits a tree to the current residuals.

Rows are binned once, to one byte per feature, and cached on the executors with their residuals. This avoids
decoding and binning rows in every round, and no tree is fitted or evaluated twice.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.functions.sql_text import (
    array,
    double,
    with_columns,
    named_columns,
    struct,
)
from shelfcast.models.blocks import (
    HIDDEN,
    TRAIN,
    VALID,
    trees_to_tuples,
    corrected,
    pack,
)
from shelfcast.models.encoding import (
    UNSEEN_CATEGORY,
    SkuCategories,
    input_columns,
    learn_bin_edges,
    learn_sku_categories,
    numeric_columns,
    with_sku_category,
)
from shelfcast.models.trees import (
    TreeEnsemble,
    TreeLearner,
    pickled_once,
    compute_residual_scale,
)
from shelfcast.schemas import NUMERIC_INPUTS, TARGET
from shelfcast.session import run_concurrently, shared_folder
from shelfcast.sources import filesystem

ROUNDS_PER_CHECKPOINT = 50
MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 4_000_000
# Skip subsampling below this many training rows, since the sample could be empty.
MIN_SAMPLED_ROWS = 20
# One in this many training rows is duplicated with its SKU masked. Without these rows, unseen SKUs would
# follow the higher-valued branch at every split.
HIDDEN_SKU_EVERY = 20


class TooLittleHistory(ValueError):
    """Raised when there are no rows to train on."""


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops early after ``patience`` rounds without a lower validation RMSE.

    Passes over the data dominate training cost, and a small step barely changes the residuals. Rounds whose learning
    rates sum to ``rate_per_pass`` therefore share one pass and its residuals. Set it to 0 for one pass per round.
    """

    max_rounds: int = 1000
    patience: int = 50
    learning_rate: float = 0.05
    max_leaves: int = 31
    min_leaf_rows: int = 20
    feature_fraction: float = 0.9
    row_fraction: float = 0.8
    rate_per_pass: float = 0.25
    max_bins: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.max_rounds, self.patience) < 1
            or min(self.max_leaves, self.max_bins) < 2
        ):
            raise ValueError(
                "max_rounds and patience must be at least 1, max_leaves and max_bins at least 2"
            )
        if self.learning_rate <= 0:
            raise ValueError("learning_rate must be above 0")
        if self.min_leaf_rows < 1 or not (
            0 < self.feature_fraction <= 1 and 0 <= self.row_fraction <= 1
        ):
            raise ValueError(
                "min_leaf_rows must be at least 1, feature_fraction and row_fraction between 0 and 1"
            )

    @property
    def rounds_per_pass(self) -> int:
        return max(1, math.floor(round(self.rate_per_pass / self.learning_rate, 6)))

    def learner(self, n_inputs: int, row_share: float, unit: float) -> TreeLearner:
        """Build the tree learner. Trees grow level-wise, so ``max_leaves`` is converted to a depth."""
        return TreeLearner(
            n_inputs=n_inputs,
            inputs_per_tree=math.ceil(self.feature_fraction * n_inputs),
            n_bins=self.max_bins,
            depth=math.ceil(math.log2(self.max_leaves)),
            min_leaf_rows=self.min_leaf_rows,
            learning_rate=self.learning_rate,
            row_share=row_share,
            unit=unit,
            seed=self.seed,
        )


DEFAULT_SETTINGS = BoostingSettings()
_get_binning_params = attrgetter("max_bins", "row_fraction", "seed")


@dataclass(frozen=True)
class DemandModel:
    """A fitted model: the target mean as base prediction, the tree ensemble and the feature encoding."""

    mean: float
    trees: TreeEnsemble
    numeric_inputs: Sequence[str]
    sku_categories: SkuCategories

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric_inputs, "sku_id"]

    @property
    def forecast(self) -> Column:
        """Column expression that predicts next week's units. Requires ``sku_category``."""
        return self.mean + self.trees.output(input_columns(self.numeric_inputs))

    def predict(self, df: DataFrame, column: str = "prediction") -> DataFrame:
        """Add the forecast of next week's units. The target is not required, and unseen SKUs are supported."""
        return with_sku_category(df, self.sku_categories).select(
            *df.columns, self.forecast.alias(column)
        )


@dataclass
class LearningCurve:
    """Training and validation RMSE for each completed round."""

    train_rmse: list[float] = field(default_factory=list)
    valid_rmse: list[float] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        return self.valid_rmse.index(min(self.valid_rmse)) + 1 if self.valid_rmse else 1

    def add(self, train_mse: float, valid_mse: float) -> None:
        """Record both RMSEs to 12 significant digits, so summation-order noise does not count as improvement."""
        self.train_rmse.append(float(f"{math.sqrt(train_mse):.12g}"))
        self.valid_rmse.append(float(f"{math.sqrt(valid_mse):.12g}"))

    def rounds_due(self, settings: BoostingSettings) -> int:
        """Return the number of rounds remaining if the validation RMSE does not improve."""
        return min(self.best_round + settings.patience, settings.max_rounds) - len(
            self.valid_rmse
        )

    def as_rows(self, spark: SparkSession) -> DataFrame:
        points = (
            struct(
                round_no=round_no,
                train_rmse=double(train_rmse),
                valid_rmse=double(valid_rmse),
            )
            for round_no, (train_rmse, valid_rmse) in enumerate(
                zip(self.train_rmse, self.valid_rmse, strict=True), 1
            )
        )
        return with_columns(
            spark.sql(f"SELECT inline({array(points)})"),
            is_best=f"round_no = {self.best_round}",
        )


class FitResult(NamedTuple):
    """The model at the best round and the learning curve used to select it."""

    model: DemandModel
    curve: LearningCurve


def _task_count(n_rows: int, cores: int, concurrent_fits: int) -> int:
    """Return the task count for a fit: at most one per core unless tasks get too large, to limit per-task overhead.

    Concurrent fits share a budget of two tasks per core, which keeps cores busy while some fits are waiting.
    """
    cores = min(cores, math.ceil(2 * cores / concurrent_fits))
    return min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK),
        cores * math.ceil(n_rows / MAX_ROWS_PER_TASK / cores),
    )


def _buffer_partitions(blocks: RDD) -> RDD:
    """Read each partition fully before emitting blocks, since heavy two-way traffic can stall a task's socket."""
    return blocks.mapPartitions(list)


class BinnedRows:
    """Binned training and validation rows, packed into ``blocks``, with their fitted encodings.

    Only ``max_bins``, ``row_fraction`` and ``seed`` affect the result, so fits that match on these can share it.
    """

    def __init__(
        self,
        train: DataFrame,
        validation: DataFrame | None,
        settings: BoostingSettings,
        numeric_inputs: Sequence[str] = NUMERIC_INPUTS,
        concurrent_fits: int = 1,
    ):
        target_stats = train.selectExpr(
            "count(*)", f"count({TARGET})", f"avg({TARGET})", f"var_pop({TARGET})"
        )
        n_rows, n_targets, mean, self.variance = target_stats.first()
        if not n_rows:
            raise TooLittleHistory("There are no rows to train on")
        if n_targets < n_rows or not math.isfinite(self.variance):
            raise ValueError(f"{TARGET} must be finite in all train rows")
        self.spark = train.sparkSession
        self.settings = settings
        self.numeric_inputs = tuple(numeric_inputs)
        # Round both values, since their last digits depend on summation order.
        mean, mean_square = float(f"{mean:.12g}"), float(
            f"{self.variance + mean**2:.3g}"
        )
        self.n_train = n_rows
        self.unit = compute_residual_scale(n_rows, mean_square)
        self.mean = self.unit * round(mean / self.unit)
        # Rows are sampled twice at the same rate: per pass, leaving out-of-bag rows for evaluation, and per tree.
        self.share = (
            math.sqrt(settings.row_fraction)
            if n_rows * settings.row_fraction >= MIN_SAMPLED_ROWS
            else 1.0
        )
        eval_df = (
            train.limit(0)
            if validation is None
            else validation.filter(f"{TARGET} IS NOT NULL")
        )
        self.categories, self.edges, self.n_valid = run_concurrently(
            self.spark,
            partial(
                learn_sku_categories,
                train,
                min(settings.max_bins - 1, math.ceil(n_rows * self.share / 4)),
            ),
            partial(learn_bin_edges, train, numeric_inputs, settings.max_bins),
            eval_df.count,
        )
        self.blocks = self._pack(train, eval_df, concurrent_fits)

    def _pack(
        self, train: DataFrame, validation: DataFrame, concurrent_fits: int
    ) -> RDD:
        """Pack rows into blocks, using one shuffle by SKU for both task partitioning and the category join.

        Skew is limited because the number of calendar weeks bounds the rows per SKU.
        """
        n_rows = self.n_train + self.n_train // HIDDEN_SKU_EVERY + self.n_valid
        n_tasks = _task_count(
            n_rows, self.spark.sparkContext.defaultParallelism, concurrent_fits
        )
        # A single partition has no partitioning key, so the join would shuffle it again.
        df = (
            self._encode(train, TRAIN)
            .union(self._encode(validation, VALID))
            .repartition(max(n_tasks, 2), "sku_id")
        )
        roles = f"IF(role = {TRAIN} AND draw % {HIDDEN_SKU_EVERY} = 0, array(role, tinyint({HIDDEN})), array(role))"
        hinted_categories = self.categories._replace(
            table=self.categories.table.hint("shuffle_hash")
        )
        df = with_sku_category(
            with_columns(df, role=f"explode({roles})"), hinted_categories
        )
        category_expr = (
            f"IF(role = {HIDDEN}, {UNSEEN_CATEGORY}, sku_category) AS sku_category"
        )
        df = df.selectExpr(
            "role", "draw", "residual", *self.numeric_inputs, category_expr
        ).coalesce(n_tasks)
        packed = df.mapInArrow(
            partial(pack, self.edges, self.settings.max_bins), "block binary"
        )
        return packed.rdd.map(lambda row: pickle.loads(row.block))

    def _encode(self, df: DataFrame, role: int) -> DataFrame:
        row_hash = f"xxhash64({self.settings.seed}, sku_id, week_start)"
        residual = f"{TARGET} - {double(self.mean)}"
        training_cols = named_columns(
            role=f"tinyint({role})", draw=row_hash, residual=residual
        )
        return df.select(
            "sku_id", *training_cols, *numeric_columns(self.numeric_inputs)
        )


class _Booster:
    """State of a training run. ``blocks`` holds the training and validation rows with their residuals."""

    def __init__(self, binned_rows: BinnedRows, settings: BoostingSettings):
        if _get_binning_params(settings) != _get_binning_params(binned_rows.settings):
            raise ValueError(
                "The rows were binned with another max_bins, row_fraction or seed"
            )
        self.spark = binned_rows.spark
        self.rows = binned_rows
        self.settings = settings
        self.learner = settings.learner(
            len(binned_rows.numeric_inputs) + 1, binned_rows.share, binned_rows.unit
        )
        self.trees = []
        self.curve = LearningCurve()
        self.valid_mse = binned_rows.variance
        self.blocks = binned_rows.blocks
        self.cached = []
        self.saved = ExitStack()

    def add_rounds(self, count: int) -> None:
        """Checkpoint the current residuals, fit ``count`` more trees and evaluate them in one job."""
        self._checkpoint()
        first_round = len(self.trees)
        while (n_fitted := len(self.trees)) < first_round + count:
            trees = self.learner.fit(
                self.blocks,
                min(self.settings.rounds_per_pass, first_round + count - n_fitted),
                n_fitted,
            )
            self.trees += trees
            update_residuals = partial(
                pickled_once(corrected),
                trees_to_tuples(trees),
                self.learner.bag(n_fitted),
            )
            self._go_on_with(_buffer_partitions(self.blocks).map(update_residuals))
        self._measure(first_round)

    def _checkpoint(self) -> None:
        """Checkpoint blocks to shared storage. Unlike Spark checkpointing, this deletes the previous one immediately."""
        with ExitStack() as stack:
            path = (
                stack.enter_context(
                    filesystem.temporary_folder(self.spark, shared_folder(self.spark))
                )
                + "/blocks"
            )
            _buffer_partitions(self.blocks).saveAsPickleFile(path, batchSize=1)
            self.close()
            self.saved = stack.pop_all()
        reloaded = self.spark.sparkContext.pickleFile(
            filesystem.escape_glob(path), minPartitions=1
        )
        self._go_on_with(reloaded.coalesce(self.blocks.getNumPartitions()))

    def _go_on_with(self, blocks: RDD) -> None:
        """Persist and switch to ``blocks``. Keep the previous RDD cached for the next job and unpersist older ones."""
        if len(self.cached) > 1:
            self.cached.pop(0).unpersist()
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.cached.append(self.blocks)

    def _measure(self, first_round: int) -> None:
        squared_errors = self.blocks.map(
            lambda block: block.squares[first_round:]
        ).reduce(np.add)
        for (
            train_sse,
            valid_sse,
            oob_sse_before,
            oob_sse_after,
        ) in squared_errors.tolist():
            if self.rows.n_valid:
                self.valid_mse = valid_sse / self.rows.n_valid
            elif self.rows.share == 1:
                self.valid_mse = train_sse / self.rows.n_train
            elif oob_sse_before:
                self.valid_mse *= oob_sse_after / oob_sse_before
            self.curve.add(train_sse / self.rows.n_train, self.valid_mse)

    def model(self, n_rounds: int) -> DemandModel:
        trees = TreeEnsemble(
            self.trees[:n_rounds], self.rows.edges, self.settings.max_bins
        )
        return DemandModel(
            self.rows.mean, trees, self.rows.numeric_inputs, self.rows.categories
        )

    def close(self) -> None:
        """Unpersist the cached RDDs and delete the checkpoint."""
        while self.cached:
            self.cached.pop().unpersist()
        self.saved.close()


def fit(
    train: DataFrame,
    validation: DataFrame | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    numeric_inputs: Sequence[str] = NUMERIC_INPUTS,
    concurrent_fits: int = 1,
) -> FitResult:
    """Fit a model with early stopping on all of ``train``, which should be stored or materialized.

    Without ``validation`` rows, each tree is evaluated on the out-of-bag rows of its pass, and the learning
    curve compounds the relative changes in error. In that case no later data can leak into the model.

    ``concurrent_fits`` is the number of fits sharing the cluster. It affects task sizing, not the model.
    """
    return fit_binned(
        BinnedRows(train, validation, settings, numeric_inputs, concurrent_fits),
        settings,
    )


def fit_binned(binned_rows: BinnedRows, settings: BoostingSettings) -> FitResult:
    """Like ``fit``, but on pre-binned rows that can be reused across fits."""
    with closing(_Booster(binned_rows, settings)) as booster:
        while remaining := booster.curve.rounds_due(settings):
            booster.add_rounds(min(remaining, ROUNDS_PER_CHECKPOINT))
    return FitResult(booster.model(booster.curve.best_round), booster.curve)


def fit_rounds(
    train: DataFrame, n_rounds: int, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DemandModel:
    """Fit a fixed number of trees, as selected by an earlier validation run."""
    with closing(_Booster(BinnedRows(train, None, settings), settings)) as booster:
        while remaining := n_rounds - len(booster.trees):
            booster.add_rounds(min(remaining, ROUNDS_PER_CHECKPOINT))
    return booster.model(n_rounds)
