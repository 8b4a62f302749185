"""Read invoice exports as rows of ``source_file``, ``received_at`` and ``content`` (null if unreadable)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from shelfcast.functions.sql_text import with_columns
from shelfcast.operators.exports import EXPORT_SUFFIX, LINE_OFFSET_COLUMN
from shelfcast.operators.loading import mark_known_files
from shelfcast.operators.long_exports import split_into_blocks, build_chunks
from shelfcast.schemas import EXPORTS
from shelfcast.session import materialize, ensure_parallelism
from shelfcast.sources import filesystem, folders

# Exports above this size are parsed in chunks of roughly one block each.
LONG_EXPORT_BYTES = 16 * 2**20
BLOCK_BYTES = 2**20

# Target input size per task, and the estimated cost of opening a file, both in bytes.
BYTES_PER_TASK = 32 * 2**20
BYTES_PER_OPENING = 2**12


def read_exports(
    spark: SparkSession, path: str, stored: DataFrame | None = None
) -> DataFrame:
    """Read exports from a single CSV file, a folder (non-recursively), or a ``*.parquet`` archive.

    Unless reading an archive, files that already have line items in ``stored`` are not opened. They are
    returned with empty content and ``is_known`` set to true.
    """
    path = str(path)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No invoice exports at {path}")
    if _is_archive(path):
        schema = StructType([*EXPORTS.schema]).add("block", LongType())
        return split_long_exports(
            spark.read.schema(schema).parquet(filesystem.escape_glob(path))
        )
    return read_listed_exports(
        _list_files(spark, path), stored, get_export_suffix(spark, path)
    )


def get_export_suffix(spark: SparkSession, path: str) -> str:
    """Return the required file name suffix, or an empty string if ``path`` points directly to an export."""
    return (
        ""
        if not _is_archive(str(path)) and filesystem.is_file(spark, str(path))
        else EXPORT_SUFFIX
    )


def archive_exports(spark: SparkSession, folder: str, archive: str) -> None:
    """Write a folder's files to a new ``*.parquet`` archive, storing large files as one row per ``block``."""
    if not _is_archive(str(archive)):
        raise ValueError(f"The name of an archive must end in .parquet: {archive}")
    _read_contents(_list_files(spark, str(folder)))[0].write.parquet(str(archive))


def stream_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's file listing for ``streaming.invoices``. Each name is emitted once, when first seen."""
    return folders.stream_listings(spark, filesystem.qualify_path(spark, str(folder)))


def read_listed_exports(
    listing: DataFrame, stored: DataFrame | None = None, suffix: str = EXPORT_SUFFIX
) -> DataFrame:
    """Read the exports in a materialized file listing, opening only new files that end in ``suffix``."""
    if stored is not None:
        listing = materialize(mark_known_files(listing, stored))
    flagged = mark_known_files(listing, None)
    should_read = ~col("is_known") & col("source_file").endswith(suffix)
    contents, has_long_exports = _read_contents(flagged.filter(should_read))
    new_exports = (
        split_long_exports(materialize(contents))
        if has_long_exports
        else contents.drop("block")
    )
    skipped = flagged.filter(~should_read).selectExpr(
        "source_file", "received_at", "'' AS content", "is_known"
    )
    exports = with_columns(new_exports, is_known="false").unionByName(
        skipped, allowMissingColumns=True
    )
    return exports.drop("is_known") if stored is None else exports


def split_long_exports(files: DataFrame) -> DataFrame:
    """Convert large exports, and those already split into ``block`` rows, to independently parseable chunks."""
    if "block" not in files.columns:
        files = with_columns(files, block="bigint(NULL)")
    is_long = (
        f"(block IS NOT NULL OR nvl(octet_length(content), 0) > {LONG_EXPORT_BYTES})"
    )
    if files.filter(is_long).count() == 0:
        return ensure_parallelism(files.drop("block"), "source_file")
    pre_split = files.filter("block IS NOT NULL").selectExpr(
        "source_file", "received_at", "block", "content AS text"
    )
    blocks = split_into_blocks(
        files.filter(f"{is_long} AND block IS NULL"), BLOCK_BYTES
    ).unionByName(pre_split)
    short_exports = ensure_parallelism(
        files.filter(f"NOT {is_long}").drop("block"), "source_file"
    )
    return with_columns(short_exports, **{LINE_OFFSET_COLUMN: "0"}).unionByName(
        build_chunks(blocks)
    )


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    path = filesystem.qualify_path(spark, path)
    folder, _, name = (
        path.rpartition("/") if filesystem.is_file(spark, path) else (path, None, None)
    )
    return materialize(folders.list_files(spark, folder, name))


def _read_contents(listing: DataFrame) -> tuple[DataFrame, bool]:
    """Read the listed files, splitting large ones into blocks. Return the contents and whether any was split."""
    is_long = f"length > {LONG_EXPORT_BYTES}"
    cost, any_long = listing.selectExpr(
        f"nvl(sum(length + {BYTES_PER_OPENING}), 0)", f"bool_or({is_long})"
    ).first()
    cores = listing.sparkSession.sparkContext.defaultParallelism
    n_tasks = 1 + max(cost // BYTES_PER_TASK, min(cores - 1, cost // 2**18))
    offsets = with_columns(
        listing,
        start=f"explode(sequence(0L, IF({is_long}, length - 1, 0L), {BLOCK_BYTES}L))",
    )
    byte_ranges = with_columns(
        offsets, end=f"IF({is_long}, start + {BLOCK_BYTES}, length)"
    )
    contents = folders.read_ranges(
        byte_ranges.repartition(n_tasks, "source_file", "start")
    )
    block_expr = f"IF({is_long}, start, NULL) AS block"
    return contents.selectExpr(
        "source_file", "received_at", "string(bytes) AS content", block_expr
    ), bool(any_long)
