"""Helpers for checkpointing intermediate tables to shared storage and for size-aware broadcast joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfcast.session import create_scratch_folder
from shelfcast.sources.filesystem import escape_glob

BROADCAST_BYTES_CONF_KEY = "shelfcast.llm.broadcastBytes"
BROADCAST_BYTES = 32 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet under ``spark.checkpoint.dir`` for the lifetime of the application.

    The result survives executor loss. Spark can also split a skewed join against it, which it cannot
    do against an aggregate that is still partitioned by the join key.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(16),
        )
    if isinstance(data_type, ArrayType):
        size_bytes = aggregate(
            value,
            lit(8).cast("long"),
            lambda acc, item: acc + _estimate_size_bytes(item, data_type.elementType),
        )
        return 8 + coalesce(size_bytes, lit(0))
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    return lit(8)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if it fits the size limit. Larger tables use a shuffle join."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(BROADCAST_BYTES))
    )
    size_bytes = (
        df.agg(F.sum(_estimate_size_bytes(struct("*"), df.schema))).first()[0] or 0
    )
    return broadcast(df) if size_bytes <= max_bytes else df


def deduplicate_keys(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one row per key in the materialized ``duplicate_keys``, passing other rows through without a shuffle."""
    if duplicate_keys.isEmpty():
        return df
    join_keys = duplicate_keys.columns
    keys_df = broadcast_if_small(duplicate_keys)
    return df.join(keys_df, join_keys, "left_anti").unionByName(
        df.join(keys_df, join_keys, "left_semi").dropDuplicates(join_keys)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning ``doc_id``, ``text`` and a boolean ``label``.

    Null ids and labels are skipped. An id with several labels or texts gets the maximum label and minimum text.
    """
    docs = select_id_and_text(docs)
    doc_labels = (
        labels.filter(col(label_column).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_column) > 0).alias("label"))
    )
    sampled_labels = (
        doc_labels.join(docs, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
