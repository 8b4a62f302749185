"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from shelfcast.llm.batches import map_batches
from shelfcast.llm.tables import checkpoint_to_parquet

EDGES_PER_TASK = 1_000_000


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the edges with one edge from each node to the smallest node in its component."""
    node_ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    is_leaf = node_ids != node_ids[parent]
    return pa.record_batch(
        {"node": node_ids[is_leaf], "root": node_ids[parent[is_leaf]]}
    )


def _contract_partitions(links: DataFrame) -> DataFrame:
    return map_batches(
        links, _contract_to_stars, "node long, root long", pool_bytes=sys.maxsize
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints_df = links.selectExpr(
        "stack(2, node, true, root, false) AS (name, is_leaf)"
    )
    return (
        endpoints_df.groupBy("name")
        .agg((bool_or("is_leaf") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``pairs_df`` to its ``root``, the smallest id in its component. Root nodes are omitted.

    Each task contracts about ``edges_per_task`` edges at a time, which subsumes a small-star step.
    Edges are partitioned by their larger endpoint, which spreads a hub's edges across all tasks.
    """
    edges_df = checkpoint_to_parquet(
        pairs_df.select(
            greatest(*pairs_df.columns).alias("node"),
            least(*pairs_df.columns).alias("root"),
        )
    )
    while (n_partitions := math.ceil(edges_df.count() / edges_per_task)) > 1:
        edges_df = checkpoint_to_parquet(
            _contract_partitions(edges_df.repartition(n_partitions, "node")).distinct()
        )
        parents_df = checkpoint_to_parquet(
            edges_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        reparented_df = edges_df.join(parents_df, "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )
        edges_df = checkpoint_to_parquet(reparented_df.distinct())
        if _is_star_forest(edges_df):
            return edges_df
    return checkpoint_to_parquet(_contract_partitions(edges_df.coalesce(1)))
