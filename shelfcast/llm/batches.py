"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Part = TypeVar("Part")
Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured, as text processing uses many times that much memory."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS, and make Arrow share NumPy's allocator to reduce peak memory usage."""
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[Part], pool_bytes: int, concat: Callable[[list[Part]], Part]
) -> Iterator[Part]:
    """Concatenate consecutive arrays or batches until they reach ``pool_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= pool_bytes:
            combined = concat(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield concat(buffer)


def map_partitions(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on size-limited batches, releasing unused worker memory before and after each task."""
    limit_batch_size(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from transform(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    pool_bytes: int = 0,
) -> DataFrame:
    """Apply ``kernel`` to each record batch, optionally coalescing batches to ``pool_bytes`` first."""
    return map_partitions(
        df,
        lambda batches: map(
            kernel, coalesce_batches(batches, pool_bytes, pa.concat_batches)
        ),
        schema,
    )


def apply_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str, *cols: Column | str
) -> Column:
    """Apply ``kernel`` to ``cols`` as an Arrow UDF.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice when filtering on the result.
    """
    limit_batch_size(SparkSession.active())
    udf = arrow_udf(lambda *arrays: kernel(*arrays), return_type)
    return udf.asNondeterministic()(*cols)
