"""Feature encoding for SKU ids and numeric inputs. Vocabularies and bins are fitted on training rows only."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit

from shelfcast.functions.metrics import round_for_comparison
from shelfcast.functions.sql_text import array, named_columns
from shelfcast.operators.ordering import rank_top_n, with_row_number
from shelfcast.schemas import TARGET
from shelfcast.session import materialize

UNSEEN_CATEGORY = 0
# Number of log-scale histogram cells per power of two. Each bin consists of whole cells.
CELLS_PER_DOUBLING = 1024


class SkuCategories(NamedTuple):
    """Lookup table mapping each training ``sku_id`` to a ``sku_category`` from 1 to ``count``."""

    table: DataFrame
    count: int


def distinct_skus(train: DataFrame) -> DataFrame:
    return train.select("sku_id").distinct()


def with_sku_codes(df: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``sku_code``: the zero-based index among the lexicographically sorted training SKUs, or null if unseen."""
    ranked_skus = with_row_number(distinct_skus(train), ["sku_id"], "place")
    return df.join(
        ranked_skus.select("sku_id", (col("place") - 1).cast("int").alias("sku_code")),
        "sku_id",
        "left",
    )


def with_known_sku(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Add ``known_sku``: whether the row's SKU is in ``skus``, which must be distinct."""
    return df.join(skus.withColumn("known_sku", lit(True)), "sku_id", "left").fillna(
        {"known_sku": False}
    )


def learn_sku_categories(train: DataFrame, most: int) -> SkuCategories:
    """Assign each training SKU to one of up to ``most`` categories, since a tree's bin count limits cardinality.

    If there are more SKUs than categories, half of the categories are dedicated to the highest-volume SKUs,
    which dominate the error. The remaining SKUs are bucketed into equal-sized groups by mean demand.
    """
    agg_cols = named_columns(
        volume=round_for_comparison(f"sum(abs({TARGET}))"),
        level=round_for_comparison(f"avg({TARGET})"),
    )
    sku_stats = materialize(train.groupBy("sku_id").agg(*agg_cols))
    n_skus = sku_stats.count()
    n_top = n_skus if n_skus <= most else most // 2
    top_skus = rank_top_n(
        sku_stats, [desc("volume"), "sku_id"], n_top, "sku_category"
    ).select("sku_id", "sku_category")
    if n_top == n_skus:
        return SkuCategories(materialize(top_skus), n_skus)
    tail_skus = with_row_number(
        sku_stats.join(broadcast(top_skus), "sku_id", "left_anti"),
        ["level", "sku_id"],
        "place",
    )
    bucketed = tail_skus.selectExpr(
        "sku_id",
        f"int({n_top + 1} + (place - 1) * {most - n_top} DIV {n_skus - n_top})",
    )
    return SkuCategories(materialize(top_skus.union(bucketed)), most)


def with_sku_category(df: DataFrame, categories: SkuCategories) -> DataFrame:
    joined = df.join(categories.table, "sku_id", "left").fillna(
        {"sku_category": UNSEEN_CATEGORY}
    )
    return joined.select(*df.columns, "sku_category")


def _non_null_double_exprs(names: Sequence[str]) -> list[str]:
    return [
        f"coalesce(double({name}), raise_error('Model input {name} is null'))"
        for name in names
    ]


def numeric_columns(numeric_inputs: Sequence[str]) -> list[Column]:
    """Return the numeric features as double columns that raise an error on null."""
    return named_columns(
        **dict(zip(numeric_inputs, _non_null_double_exprs(numeric_inputs), strict=True))
    )


def input_columns(numeric_inputs: Sequence[str]) -> list[Column]:
    return [*numeric_columns(numeric_inputs), col("sku_category")]


def learn_bin_edges(
    train: DataFrame, numeric_inputs: Sequence[str], most: int
) -> list[list[float]]:
    """Compute edges for up to ``most`` roughly equal-frequency bins per feature, using all training rows.

    The number of histogram cells collected to the driver depends on the value range, not on the row count.
    """
    values = train.selectExpr(
        f"posexplode({array(_non_null_double_exprs(numeric_inputs))}) AS (input_no, value)"
    )
    cell_key = named_columns(
        is_negative="value < 0", cell=f"floor({CELLS_PER_DOUBLING} * log2(abs(value)))"
    )
    histogram = values.groupBy("input_no", *cell_key).agg(
        *named_columns(low="min(value)", high="max(value)", n_rows="count(*)")
    )
    cells = np.array(
        sorted(histogram.select("input_no", "low", "high", "n_rows").collect())
    )
    if not (is_finite := np.isfinite(cells).all(axis=1)).all():
        raise ValueError(
            f"Model input {numeric_inputs[int(cells[is_finite.argmin(), 0])]} is not finite"
        )
    return [
        _compute_bin_edges(*cells[cells[:, 0] == input_no, 1:].T, most)
        for input_no in range(len(numeric_inputs))
    ]


def _compute_bin_edges(
    low: np.ndarray, high: np.ndarray, n_rows: np.ndarray, most: int
) -> list[float]:
    """Compute quantile edges. Quantiles sharing a cell shift to the next cells, so frequent values waste no bins."""
    n_bins = min(most, len(low))
    edge_indices = np.arange(n_bins - 1)
    quantile_cells = np.searchsorted(
        n_rows.cumsum(), (edge_indices + 1) * n_rows.sum() / n_bins
    )
    last_cells = edge_indices + np.maximum.accumulate(
        quantile_cells - edge_indices
    ).clip(0, len(low) - n_bins)
    return (high[last_cells] / 2 + low[last_cells + 1] / 2).tolist()
