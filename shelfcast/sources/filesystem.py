"""Small-file utilities built on the Hadoop FileSystem API, for local storage, HDFS and object stores."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if the folder is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    names = (statuses[index].getPath().getName() for index in range(len(statuses)))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename_no_overwrite(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or folder to its final path, failing if the destination exists."""
    (fs, source), (_, target) = _resolve_path(spark, temp_path), _resolve_path(
        spark, path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"Another writer has already published {path}")


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing to a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_no_overwrite(spark, temp_path, path)


def _create_unique_folder(spark: SparkSession, parent: str):
    fs, hadoop_path = _resolve_path(spark, f"{parent}/shelfcast-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` that is deleted when the context exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)
