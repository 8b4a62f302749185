"""Language identification for web pages, combining four signals with Bayes' rule.

    posterior = host prior * P(text | language) * P(declared language | language) * P(suffix | language)

The text model is naive Bayes over byte trigrams. Its predictions on all pages are used to estimate the reliability
of declared languages and each host's language distribution. Priors are smoothed hierarchically: host towards
domain, domain towards suffix and suffix towards the whole crawl, with more shrinkage where there are fewer pages.
"""

from __future__ import annotations

import html
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
    zip_with,
)

from shelfcast.llm.arrays import (
    flatten_bytes,
    dictionary_encode,
    parent_indices,
    to_python_strings,
)
from shelfcast.llm.batches import apply_arrow_udf, map_partitions
from shelfcast.llm.tables import broadcast_if_small, checkpoint_to_parquet
from shelfcast.llm.urls import normalize_host, extract_host

UNDETERMINED = "und"
MAX_LANGUAGES = 500
TRIGRAM_BITS = 16

# Trigrams overlap and words repeat, so down-weight each trigram and cap the effective trigram count per text.
TRIGRAM_WEIGHT, MAX_EVIDENCE = 1 / 3, 300
# Strength of the parent level's prior, as a pseudo-count of pages.
PRIOR_PAGES = 10.0

# Country-code TLDs by language, and the likelihood ratio applied to a language when a page has one of its TLDs.
COUNTRY_SUFFIXES = {
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "be ca ch fr",
    "it": "it",
    "ja": "jp",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
SUFFIX_ODDS = 10.0

_NON_TEXT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?![^\s/>]).*?(?:</\1\s*>|\z)"
)
# The next tag of the same name must close the element, so an unclosed one cannot match a later one's closing tag.
_BOILERPLATE_PATTERN = (
    r"(?i)<(nav|aside|footer)[\s>](?:[^<]++|<(?!/?\1[\s>]))*+</\1\s*>"
)
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed trigram in each language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each byte trigram centred on a letter. Non-ASCII bytes count as letters."""
    data, offsets = flatten_bytes(texts)
    casefold_table = bytes(
        byte if byte > 0x7F or chr(byte).isalpha() else 0 for byte in range(256)
    ).lower()
    middle = np.frombuffer(data.tobytes().translate(casefold_table), np.uint8)
    left = np.roll(middle, 1)
    right = np.roll(middle, -1)
    non_empty = np.diff(offsets) > 0
    left[offsets[:-1][non_empty]] = right[offsets[1:][non_empty] - 1] = 0
    letter_indices = np.flatnonzero(middle)
    trigrams = (left.astype(np.uint32) << 16 | middle.astype(np.uint32) << 8 | right)[
        letter_indices
    ]
    return (
        parent_indices(np.searchsorted(letter_indices, offsets)),
        trigrams * np.uint32(0x9E3779B1) >> 32 - TRIGRAM_BITS,
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}
    for batch in batches:
        codes, languages = dictionary_encode(batch["lang"])
        rows, trigrams = _extract_trigrams(batch["text"])
        batch_counts = np.bincount(
            codes[rows] << TRIGRAM_BITS | trigrams,
            minlength=len(languages) << TRIGRAM_BITS,
        )
        for language, lang_counts in zip(
            languages.to_pylist(), batch_counts.reshape(len(languages), -1), strict=True
        ):
            counts[language] = counts.get(language, 0) + lang_counts
    for language, lang_counts in counts.items():
        observed = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "trigram": observed,
                "n": lang_counts[observed],
            }
        )


def train_language_model(docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Train on every ``text`` with a ``lang`` label, mixing in a uniform distribution with weight ``smoothing``."""
    labelled = docs.select("lang", "text").dropna()
    if docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values, so it cannot hold languages"
        )
    partial_counts = map_partitions(
        labelled, _count_trigrams, "lang string, trigram long, n long"
    )
    trigram_counts = (
        partial_counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages, codes = np.unique(trigram_counts["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages), 1 << TRIGRAM_BITS))
    counts[codes, trigram_counts["trigram"].to_numpy()] = trigram_counts["n"].to_numpy()
    probs = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / counts.shape[1]
    return LanguageModel(tuple(languages), np.log(probs).astype(np.float32))


def _text_posteriors(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Return each text's normalized likelihood per language, or null for a text without letters."""
    rows, trigrams = _extract_trigrams(
        pa.array(map(html.unescape, to_python_strings(texts)), pa.string())
    )
    lengths = np.bincount(rows, minlength=len(texts))
    scores = np.stack(
        [
            np.bincount(rows, log_probs[trigrams], len(texts))
            for log_probs in model.log_probabilities
        ],
        axis=1,
    )
    scores = (
        scores
        * (TRIGRAM_WEIGHT * MAX_EVIDENCE / np.maximum(lengths, MAX_EVIDENCE))[:, None]
    )
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    probs = pa.array((odds / odds.sum(axis=1, keepdims=True)).ravel())
    offsets = pa.array(np.arange(len(texts) + 1) * len(model.languages), pa.int32())
    return pa.ListArray.from_arrays(offsets, probs).take(
        pa.array(np.arange(len(texts)), mask=lengths == 0)
    )


def extract_visible_text(markup: Column) -> Column:
    """Strip tags, comments, scripts, styles, menus and footers. The text of unclosed menus and footers is kept."""
    for pattern in (_NON_TEXT_PATTERN, _BOILERPLATE_PATTERN, "<[^<>]*>"):
        markup = regexp_replace(markup, pattern, " ")
    return markup


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    declared = lower(regexp_extract("html", _HTML_LANG_PATTERN, 1))
    votes = apply_arrow_udf(
        partial(_text_posteriors, model=model),
        "array<double>",
        extract_visible_text(col("html")),
    )
    return pages.select(
        "page_id",
        normalize_host(extract_host(col("url"))).alias("host"),
        when(declared.isin(*model.languages), declared).alias("declared"),
        votes.alias("votes"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _sum_votes(votes_col: str, model: LanguageModel) -> Column:
    """Sum vote arrays element-wise, using decimals so the result does not depend on summation order."""
    sums = (
        F.sum(col(votes_col)[lang_idx].cast("decimal(24, 9)"))
        for lang_idx in range(len(model.languages))
    )
    return array(*(coalesce(total.cast("double"), lit(0.0)) for total in sums)).alias(
        "totals"
    )


def _posterior_mean(totals: Column, prior: Column) -> Column:
    """Return the mean of the Dirichlet posterior."""
    effective_pages = _array_sum(totals) + PRIOR_PAGES
    return zip_with(
        totals,
        prior,
        lambda votes, prior_prob: (votes + PRIOR_PAGES * prior_prob) / effective_pages,
    )


def _aggregate_host_votes(signals: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``host`` with its pages' vote ``totals`` and the ``prior`` inherited from its parent levels."""
    hosts = checkpoint_to_parquet(
        signals.groupBy("host").agg(_sum_votes("votes", model))
    )
    uniform = array_repeat(lit(1 / len(model.languages)), len(model.languages))
    parent_priors = hosts.agg(_sum_votes("totals", model)).select(
        lit("").alias("parent"), _posterior_mean(col("totals"), uniform).alias("prior")
    )
    for n_labels in (1, 2):
        level = hosts.groupBy(
            substring_index("host", ".", -n_labels).alias("name")
        ).agg(_sum_votes("totals", model))
        level = level.join(
            broadcast_if_small(checkpoint_to_parquet(parent_priors)),
            substring_index("name", ".", 1 - n_labels) == col("parent"),
        )
        parent_priors = level.select(
            col("name").alias("parent"),
            _posterior_mean(col("totals"), col("prior")).alias("prior"),
        )
    return hosts.join(
        broadcast_if_small(checkpoint_to_parquet(parent_priors)),
        substring_index("host", ".", -2) == col("parent"),
    ).drop("parent")


def _declaration_likelihoods(signals: DataFrame, model: LanguageModel) -> Column:
    """Look up P(declared | language) for each row's declared language in an estimated confusion matrix.

    The prior assumes that 90% of declarations are correct.
    """
    n_languages = len(model.languages)
    declared_pages = signals.filter(col("declared").isNotNull())
    votes_by_declared = dict(
        declared_pages.groupBy("declared").agg(_sum_votes("votes", model)).collect()
    )
    counts = np.array(
        [
            votes_by_declared.get(language, [0.0] * n_languages)
            for language in model.languages
        ]
    )
    counts += PRIOR_PAGES * (0.9 * np.eye(n_languages) + 0.1 / n_languages)
    confusion_matrix = from_json(
        lit(str((counts / counts.sum(axis=0)).tolist())), "array<array<double>>"
    )
    declared_idx = (
        array_position(lit(list(model.languages)), col("declared")).cast("int") - 1
    )
    return coalesce(
        get(confusion_matrix, declared_idx), array_repeat(lit(1.0), n_languages)
    )


def _suffix_likelihood(language: str) -> Column:
    suffixes = COUNTRY_SUFFIXES.get(language, "").split()
    return when(substring_index("host", ".", -1).isin(suffixes), SUFFIX_ODDS).otherwise(
        1.0
    )


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``page_id``, the predicted ``lang``, its posterior ``confidence``, ``text_lang`` and ``declared_lang``.

    A page's own vote is excluded from its host's totals. Missing signals, such as a null or empty ``url`` or
    ``html`` or an unknown declared language, favour no language, so such a page falls back to the prior.
    Ties are broken by code point order. If the model has no languages, all pages are ``und`` with confidence 0.
    Each input row produces one output row and one vote, regardless of its id. Other columns are dropped.
    """
    if not model.languages:
        null_exprs = ("string(NULL) AS text_lang", "string(NULL) AS declared_lang")
        return pages.selectExpr(
            "page_id", f"'{UNDETERMINED}' AS lang", "0D AS confidence", *null_exprs
        )
    signals = checkpoint_to_parquet(_extract_language_signals(pages, model))
    votes = col("votes")
    leave_one_out_totals = coalesce(
        zip_with("totals", votes, lambda total, vote: greatest(total - vote, lit(0.0))),
        "totals",
    )
    odds = [
        col("prior")[lang_idx]
        * coalesce(votes[lang_idx], lit(1.0))
        * col("declaration")[lang_idx]
        * _suffix_likelihood(language)
        for lang_idx, language in enumerate(model.languages)
    ]

    def argmax_language(scores: Column) -> Column:
        return get(
            lit(list(model.languages)),
            array_position(scores, array_max(scores)).cast("int") - 1,
        )

    return (
        signals.join(
            broadcast_if_small(
                checkpoint_to_parquet(_aggregate_host_votes(signals, model))
            ),
            "host",
        )
        .withColumn("prior", _posterior_mean(leave_one_out_totals, col("prior")))
        .withColumn("declaration", _declaration_likelihoods(signals, model))
        .withColumn("odds", array(*odds))
        .select(
            "page_id",
            argmax_language(col("odds")).alias("lang"),
            (array_max("odds") / _array_sum(col("odds"))).alias("confidence"),
            argmax_language(votes).alias("text_lang"),
            col("declared").alias("declared_lang"),
        )
    )
