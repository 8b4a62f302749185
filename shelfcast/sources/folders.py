"""List and read the files in a folder from within Spark tasks.

Spark's built-in file sources are unsuitable when every delivered file must be accounted for: they hold the full listing
in memory, skip empty files and names starting with ``_`` or ``.``, recurse into ``key=value`` folders and fail the job
on a single unreadable file. A folder is either a path mounted on every executor or a URI that PyArrow can open.
"""

from __future__ import annotations

import os
import re
import sys
import time
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so that executors only need PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING = "source_file string, received_at timestamp, length long, folder string"
# Relist a watched folder at this interval even if its mtime is unchanged, since some mounts do not update it.
RELIST_SECONDS = 60
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20
_LOOKAHEAD_BYTES = 2**16


class FileEntry(NamedTuple):
    name: str
    modified_micros: int
    length: int


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?s)file:(?://)?(/.*)|(/.*)", path):
        return fs.LocalFileSystem(), local_match[1] or local_match[2]
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _to_file_entry(file_info: fs.FileInfo) -> FileEntry:
    return FileEntry(
        file_info.base_name, (file_info.mtime_ns or 0) // 1000, file_info.size
    )


def _entries(folder: str) -> Iterator[FileEntry]:
    """Yield the files directly under ``folder``. Local listings are lazy and include broken symlinks."""
    filesystem, path = _resolve_path(folder)
    if filesystem.type_name != "local":
        yield from (
            _to_file_entry(info)
            for info in filesystem.get_file_info(fs.FileSelector(path))
            if info.is_file
        )
        return
    with os.scandir(path) as dir_entries:
        for entry in dir_entries:
            name = os.fsencode(entry.name).decode(errors="backslashreplace")
            try:
                stat_result = entry.stat()
            except OSError:
                yield FileEntry(name, os.stat(path).st_mtime_ns // 1000, 0)
            else:
                if entry.is_file():
                    yield FileEntry(
                        name, stat_result.st_mtime_ns // 1000, stat_result.st_size
                    )


def _iter_listing_batches(
    folder: str, entries: Iterable[FileEntry]
) -> Iterator[pa.RecordBatch]:
    entries = iter(entries)
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        names, mtimes, lengths = zip(*batch, strict=True)
        mtimes = pa.array(mtimes, pa.timestamp("us", "UTC"))
        folders = [folder] * len(batch)
        yield pa.record_batch(
            {
                "source_file": names,
                "received_at": mtimes,
                "length": lengths,
                "folder": folders,
            }
        )


def list_files(spark: SparkSession, folder: str, only: str | None = None) -> DataFrame:
    """Return one ``LISTING`` row per file directly under ``folder``, or just for the file named by ``only``.

    The listing is recomputed each time the DataFrame is evaluated.
    """

    def list_on_executor(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_path(folder)
        return _iter_listing_batches(
            folder,
            (
                [_to_file_entry(filesystem.get_file_info(f"{path}/{only}"))]
                if only
                else _entries(folder)
            ),
        )

    return spark.range(1, numPartitions=1).mapInArrow(list_on_executor, LISTING)


def _find_line_start(file: pa.NativeFile, offset: int, length: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, or ``length`` if there is none."""
    while 0 < offset < length:
        newline_index = file.read_at(
            min(_LOOKAHEAD_BYTES, length - offset), offset - 1
        ).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index
        offset += _LOOKAHEAD_BYTES
    return min(offset, length)


def _read_lines(
    filesystem: fs.FileSystem, path: str, start: int, end: int, length: int
) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            offset = _find_line_start(file, start, min(end, length))
            return (
                file.read_at(_find_line_start(file, end, length) - offset, offset)
                if offset < min(end, length)
                else b""
            )
    except OSError:
        return None


def _read_range_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        resolved_folders = {
            folder: _resolve_path(folder)
            for folder in batch["folder"].unique().to_pylist()
        }
        range_columns = (
            batch.select(["folder", "source_file", "start", "end", "length"])
            .to_pydict()
            .values()
        )
        chunks, buffered_bytes = [], 0
        for rows_read, (folder, name, *bounds) in enumerate(
            zip(*range_columns, strict=True), start=1
        ):
            filesystem, path = resolved_folders[folder]
            chunks.append(_read_lines(filesystem, f"{path}/{name}", *bounds))
            buffered_bytes += len(chunks[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                yield batch[rows_read - len(chunks) : rows_read].append_column(
                    "bytes", pa.array(chunks, pa.binary())
                )
                chunks, buffered_bytes = [], 0


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Add a ``bytes`` column with the lines starting in ``[start, end)``, or null if the file is unreadable."""
    return ranges_df.mapInArrow(
        _read_range_batches, f"{ranges_df.schema.toNullable().toDDL()}, bytes binary"
    )


def _get_folder_mtime(folder: str) -> int | None:
    """Return the folder's modification time, or ``None`` if the filesystem does not track it."""
    filesystem, path = _resolve_path(folder)
    return (
        filesystem.get_file_info(path).mtime_ns
        if filesystem.type_name in ("local", "hdfs")
        else None
    )


class _ListingReader(DataSourceStreamReader):
    """Stream reader that lists the folder in a single task for each new offset.

    The offset advances on startup, when the folder may have changed, and after ``RELIST_SECONDS``.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.listing = None
        self.modified = None
        self.due = 0.0

    def initialOffset(self) -> dict:
        return {"listing": None}

    def latestOffset(self) -> dict:
        mtime = _get_folder_mtime(self.folder)
        now = time.monotonic()
        if mtime is None or mtime != self.modified or now >= self.due:
            self.listing, self.modified, self.due = (
                uuid.uuid4().hex,
                mtime,
                now + RELIST_SECONDS,
            )
        return {"listing": self.listing}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(0)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _iter_listing_batches(self.folder, _entries(self.folder))


class FolderListings(DataSource):
    def schema(self) -> str:
        return LISTING

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingReader(self.options["folder"])


def stream_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's full ``LISTING`` in every micro-batch. The caller tracks which files it has processed."""
    # Without this, an availableNow query would stop after retrying an interrupted batch instead of catching up.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", True)
    spark.dataSource.register(FolderListings)
    return (
        spark.readStream.format(FolderListings.name()).option("folder", folder).load()
    )
