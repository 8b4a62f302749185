"""SparkSession setup and shared execution helpers."""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SORTED_ROWS_PER_TASK = 500_000
CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Configure resources through ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    return filesystem.create_temp_folder(spark, shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _round_trip_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(folder)
    )


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that large, frequently read results benefit from column pruning."""
    return _round_trip_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files that are deleted when the context exits."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(spark, shared_folder(spark)) as folder:
        yield _round_trip_parquet(rows, folder)


def ensure_parallelism(scan: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan across all cores, but only if it has too few partitions to keep them busy."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * scan.rdd.getNumPartitions() > cores:
        return scan
    return scan.repartition(cores, *columns)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """Repartition an estimated ``n_rows`` rows for a window or join on ``columns`` to limit sort size per task.

    Spark does not add shuffle partitions as the row count grows, and AQE coalesces them by compressed size.
    """
    spark = rows.sparkSession
    n_tasks = math.ceil(n_rows / SORTED_ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    if n_tasks <= min(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return rows
    return rows.repartition(cores * math.ceil(n_tasks / cores), *columns)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    threads: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions in a thread pool so that one job's stragglers do not block the next."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    return run_concurrently(spark, *(partial(action, item) for item in items))
