"""Queries that run the corpus operators with default settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and ``pages``
(page_id, url, html) as ``<name>.parquet``. Vocabularies are read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    trim,
)

from shelfcast.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    substrings,
    toxicity,
    urls,
)
from shelfcast.llm.urls import ALLOW, BLOCK, SiteRule
from shelfcast.llm.words import collapse_whitespace
from shelfcast.session import create_scratch_folder
from shelfcast.sources.filesystem import escape_glob

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = mixing.MixSettings(budget=1.5, max_epochs=2)
NEAR_DUPLICATE_SIMILARITY = jaccard.SimilaritySettings(width=4, threshold=0.85)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan the data mix, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    weight = get(lit(list(SOURCE_WEIGHTS)), col("source_no") % len(SOURCE_WEIGHTS))
    return mixing.plan_mix(docs, weight, MIX_SETTINGS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.encode(
        _read_documents(spark, data_dir),
        load_default_vocabulary(),
        as_bytes=True,
        round_trip=True,
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the base and learned rules, and any rejection reason."""
    docs = _read_documents(spark, data_dir)
    evaluated_df = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words found in earlier documents; return word counts and a digest of the remaining text."""
    docs = _read_documents(spark, data_dir)
    deduplicated_df = substrings.remove_spans(
        docs, substrings.find_duplicate_spans(docs)
    )
    normalized_text = trim(collapse_whitespace("text"))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and most toxic clause pattern. Training holds out a third of the labels."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
        array_max(arrays_zip("clauses.score", "clauses.pattern"))["pattern"].alias(
            "worst_pattern"
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them as shards and read them back."""
    vocabulary = load_default_vocabulary()
    sequences = packing.pack_texts(
        _read_documents(spark, data_dir),
        vocabulary,
        packing.SequenceLayout(len(vocabulary)),
    )
    return packing.write_packed(sequences, f"{create_scratch_folder(spark)}/sequences")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, using the site rules and falling back to the pattern blocklist."""
    return urls.evaluate_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL. The text model is trained on the documents."""
    model = language.train_language_model(_read_documents(spark, data_dir))
    return language.identify_languages(read_table(spark, data_dir, "pages"), model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix of 1.5 times the corpus size."""
    documents = plan_default_mix(_read_documents(spark, data_dir)).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, after normalizing whitespace."""
    return exact_dedup.deduplicate(_read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose four-word shingles have at least 85% Jaccard similarity."""
    return jaccard.find_similar_groups(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )
