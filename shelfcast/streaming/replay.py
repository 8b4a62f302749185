"""Backfill a stream from a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import map_concurrently
from shelfcast.sources import filesystem


def replay(
    df: DataFrame,
    order_by: str,
    landing_folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Stream ``df`` through a new ``landing_folder`` in roughly equal batches, split on a non-null ``order_by`` column.

    ``start_query`` must start a query that stops after processing all available data. It is restarted
    after each batch lands and resumes from its checkpoint, so a batch can contain any number of files.
    """
    spark = df.sparkSession
    order_column = col(order_by)
    quantiles = [index / batches for index in range(1, batches + 1)]
    boundaries = (
        df.agg(percentile_approx(order_column, quantiles, 100 * batches)).first()[0]
        or []
    )[:-1]
    above_boundary = [
        lit(True),
        *(order_column > boundary for boundary in boundaries),
        lit(False),
    ]

    def stage_batch(batch_index: int) -> str:
        staging_path = f"{landing_folder}/_batch-{batch_index}"
        df.filter(
            above_boundary[batch_index] & ~above_boundary[batch_index + 1]
        ).write.parquet(staging_path)
        return staging_path

    staging_paths = map_concurrently(spark, stage_batch, range(len(boundaries) + 1))
    stream_df = spark.readStream.schema(df.schema).parquet(
        filesystem.escape_glob(landing_folder), recursiveFileLookup=True
    )
    for batch_index, staging_path in enumerate(staging_paths):
        filesystem.rename_no_overwrite(
            spark, staging_path, f"{landing_folder}/batch-{batch_index}"
        )
        start_query(stream_df).awaitTermination()
