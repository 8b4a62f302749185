"""Build postings, one small record per word of a corpus, as rows that Spark can sort, count and spill.

Postings from the same batch with the same target partition are shuffled as plain arrays, one per column. This
avoids the per-row header, which would be a large fraction of each posting's size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, posexplode

from shelfcast.llm.arrays import to_list_array, run_offsets
from shelfcast.llm.batches import map_batches
from shelfcast.llm.tables import get_shuffle_partitions


class PartitionSizing(NamedTuple):
    """Approximate number of postings per partition."""

    bucket_records: int = 800_000


DEFAULT_SIZING = PartitionSizing()


def build_bucketed_postings(
    docs: DataFrame,
    postings_fn: Callable[[pa.RecordBatch], np.ndarray],
    columns: Sequence[str],
    n_postings: int,
    sizing: PartitionSizing = DEFAULT_SIZING,
    partition_key_fn: Callable[[np.ndarray], np.ndarray] = itemgetter(0),
) -> DataFrame:
    """Return ``columns`` and ``bucket`` from the int64 matrix that ``postings_fn`` builds per batch of ``docs``.

    Postings are bucketed by ``partition_key_fn``, which defaults to their first column. The result is partitioned
    by bucket, so an aggregation or window whose keys include it needs no further shuffle.
    """
    n_buckets = max(
        get_shuffle_partitions(docs), math.ceil(n_postings / sizing.bucket_records)
    )

    def group_by_bucket(batch: pa.RecordBatch) -> pa.RecordBatch:
        postings = postings_fn(batch)
        buckets = (partition_key_fn(postings) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        bounds = run_offsets(buckets[order])
        arrays = (to_list_array(values[order], bounds) for values in postings)
        return pa.record_batch(
            [*arrays, buckets[order[bounds[:-1]]].astype(np.int32)],
            [*columns, "bucket"],
        )

    schema = "".join(f"{name} array<long>, " for name in columns) + "bucket int"
    key_column, *value_columns = columns
    partitioned_df = map_batches(docs, group_by_bucket, schema).repartitionById(
        n_buckets, "bucket"
    )
    exploded_df = partitioned_df.select(
        posexplode(key_column).alias("place", key_column), *value_columns, "bucket"
    )
    return exploded_df.select(
        key_column,
        *(get(name, "place").alias(name) for name in value_columns),
        "bucket",
    )
