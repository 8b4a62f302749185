"""Convert raw documents to token ids: quality filtering, exact and near deduplication, mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import bpe, exact_dedup, jaccard, mixing, quality
from shelfcast.llm.queries import load_default_vocabulary, plan_default_mix, read_table
from shelfcast.llm.tables import checkpoint_to_parquet
from shelfcast.session import build_session


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have null or empty text, or fail the base rules or those learned from ``labels``."""
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text counts as empty, and rows with a null id are kept."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Rows with no words or a null id are kept, and rows that share an id are kept or dropped together.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, truncate and drop documents so that each source meets its target word count.

    A null source is treated as its own source, every row counts regardless of id, and rows with no words are dropped.
    """
    return mixing.materialize_mix(docs, plan_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and the SHA-256 digest of their decoded bytes. Null text yields no tokens."""
    encoded = bpe.encode(docs, load_default_vocabulary(), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", keep_good_texts),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output to Parquet on shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
