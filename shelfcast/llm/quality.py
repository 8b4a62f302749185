"""An interpretable quality filter: two fixed rules, followed by a decision list trained on labelled texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, xxhash64

from shelfcast.llm.arrays import (
    flatten_bytes,
    list_offsets,
    dictionary_encode,
    parent_indices,
    to_struct_array,
    segment_sums,
)
from shelfcast.llm.batches import apply_arrow_udf
from shelfcast.llm.decision_list import Condition, Rule, first_match, learn_rules
from shelfcast.llm.tables import sample_labelled_docs
from shelfcast.llm.words import WORD_PATTERN, Words, split_words

# Reject texts with fewer than 50 words, or with more than half of their words in repeated trigrams.
BASE_RULES = (
    Rule((Condition("n_words", "<=", 49),)),
    Rule((Condition("repeat_share", ">", 0.5),)),
)
MAX_EXAMPLES = 20_000

# Byte values counted by each statistic. In UTF-8, every code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_full_stops": b".",
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Features available to rules in addition to the word count, as (numerator, denominator) statistics.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "full_stops_per_word": ("n_full_stops", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def _count_characters(words: Words) -> dict[str, np.ndarray]:
    content, bounds = flatten_bytes(words.vocabulary)
    counts = {}
    for name, byte_values in _COUNTED_BYTES.items():
        per_word = segment_sums(
            np.isin(np.arange(256), list(byte_values))[content], bounds
        )
        counts[name] = segment_sums(per_word[words.codes], words.bounds)
    return counts


def _count_repetitions(words: Words) -> dict[str, np.ndarray]:
    """Count distinct words and words in repeated trigrams. Per-text dictionary encoding keeps n-gram matches exact."""
    rows = parent_indices(words.bounds)
    n_texts = len(words.bounds) - 1
    unigrams, distinct = dictionary_encode(rows << 32 | words.codes)
    starts = np.flatnonzero(
        (rows[:-2] == rows[2:]) & (np.bincount(unigrams)[unigrams[:-2]] > 1)
    )
    ngrams = unigrams[starts]
    for shift in (1, 2):
        ngrams, _ = dictionary_encode(ngrams << 32 | words.codes[starts + shift])
        is_repeated = np.bincount(ngrams)[ngrams] > 1
        ngrams = ngrams[is_repeated]
        starts = starts[is_repeated]
    repeat_mask = np.zeros(len(rows), bool)
    repeat_mask[starts[:, None] + np.arange(3)] = True
    return {
        "n_distinct_words": np.bincount(distinct.to_numpy() >> 32, minlength=n_texts),
        "n_repeat_words": segment_sums(repeat_mask, words.bounds),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts.cast(pa.binary()), "\n")
    codes, lines = dictionary_encode(line_lists.flatten())
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(False)[codes]
    rows = parent_indices(list_offsets(line_lists))[has_word]
    _, distinct = dictionary_encode(rows << 32 | codes[has_word])
    n_lines = np.bincount(rows, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct.to_numpy() >> 32, minlength=len(texts)),
    }


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    counts = _count_characters(words) | _count_repetitions(words) | _count_lines(texts)
    return to_struct_array(n_words=np.diff(words.bounds), **counts)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the counts in ``STATISTICS``, all 0 for a null or empty text.

    Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    return apply_arrow_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS), text
    )


def derive_features(statistics: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {name: ratio(*operands) for name, operands in _RATIOS.items()} | {
        "n_words": statistics["n_words"]
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules to reject documents that pass the base rules but have a ``quality`` of 0 in ``labels``.

    Rules are fitted to the statistics of at most ``max_examples`` labelled texts. Without labels, the list is empty.
    """
    features = derive_features(col("statistics"))
    examples = (
        sample_labelled_docs(docs, labels, "quality", max_examples)
        .withColumn("statistics", text_statistics("text"))
        .filter(first_match(BASE_RULES, features).isNull())
        .select(
            xxhash64("doc_id").alias("draw"),
            "label",
            *(value.alias(name) for name, value in features.items()),
        )
        .toArrow()
        .sort_by("draw")
    )
    return learn_rules(
        {name: examples[name].to_numpy() for name in features},
        ~examples["label"].to_numpy(),
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed``, ``kept`` and the ``rule`` that rejected the text, if any.

    Rows are evaluated independently, regardless of id; null and empty texts fail the base rules. A value
    equal to a threshold is treated as below it. Other columns are dropped.
    """
    features = derive_features(col("statistics"))
    rule = first_match([*BASE_RULES, *rules], features)
    base_failed = first_match(BASE_RULES, features).isNotNull()
    return docs.select("doc_id", text_statistics("text").alias("statistics")).select(
        "doc_id",
        "statistics.*",
        base_failed.alias("base_failed"),
        rule.isNull().alias("kept"),
        rule.alias("rule"),
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns. Requires no shuffle."""
    stats_df = docs.select(
        struct("*").alias("row"), text_statistics("text").alias("statistics")
    )
    return stats_df.filter(
        first_match([*BASE_RULES, *rules], derive_features(col("statistics"))).isNull()
    ).select("row.*")
