"""Whitespace tokenization helpers: Spark column expressions and vectorized operations on batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace
from xxhash import xxh3_64_intdigest

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    dictionary_encode,
    parent_indices,
    mix64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space. Null becomes an empty string."""
    return regexp_replace(
        coalesce(text, lit("")),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))",
        " ",
    )


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order. Byte offsets are relative to the batch start."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Windows(NamedTuple):
    """Word n-grams, each with its text's row index, its starting word position and a 64-bit fingerprint."""

    rows: np.ndarray
    places: np.ndarray
    fingerprints: np.ndarray


def is_word_byte(text_bytes: np.ndarray) -> np.ndarray:
    return (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))


def find_word_boundaries(
    word_mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets from a mask of word bytes. Words never cross text boundaries."""
    padded_mask = np.concatenate([[False], word_mask, [False]])
    prev_in_word = padded_mask[:-1]
    next_in_word = padded_mask[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def split_words(texts: pa.Array) -> Words:
    text_bytes, text_offsets = flatten_bytes(texts)
    word_mask = is_word_byte(text_bytes)
    starts, ends = find_word_boundaries(word_mask, text_offsets)
    codes, vocabulary = dictionary_encode(
        to_binary_array(text_bytes[word_mask], lengths_to_offsets(ends - starts))
    )
    return Words(codes, vocabulary, np.searchsorted(starts, text_offsets), starts, ends)


def word_windows(texts: pa.Array, width: int, keep_short: bool = False) -> Windows:
    """Return all n-grams of ``width`` words. With ``keep_short``, a shorter non-empty text yields one n-gram."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )

    padded_offsets = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[
        np.arange(len(words.codes)) + width * parent_indices(words.bounds)
    ] = vocab_hashes[words.codes]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    window_offsets = lengths_to_offsets(
        np.maximum(word_counts - width + 1, keep_short & (word_counts > 0))
    )
    row_indices = parent_indices(window_offsets)
    positions = np.arange(len(row_indices)) - window_offsets[row_indices]
    return Windows(
        row_indices,
        positions,
        mix64(rolling_hashes[padded_offsets[row_indices] + positions]).view(np.int64),
    )
