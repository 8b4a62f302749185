from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import substrings
from shelfcast.llm.postings import PartitionSizing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    to_sorted_tuples,
    get_physical_plan,
    generate_text,
    split_words,
)


def word_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_deduplicate(rows, width):
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(word_ngrams(split_words(text), width), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = (
            pos
            for pos, ngram in enumerate(word_ngrams(words, width))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ], len(words), len(removed_positions)


def assert_matches_brute_force(spark, rows, width, **options):
    docs = documents(spark, rows)
    cleaned = substrings.remove_spans(
        docs, substrings.find_duplicate_spans(docs, width, **options)
    ).collect()
    actual = (
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in cleaned
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_deduplicate(rows, width)
    )


WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


@given(WORD_LIST_STRATEGY, st.lists(WORD_LIST_STRATEGY, max_size=3), st.integers(1, 4))
def test_factors_match_references_and_cover_all_shared_ngrams(
    target, references, width
):
    reference_ngrams = {
        ngram for reference in references for ngram in word_ngrams(reference, width)
    }
    covered_starts = set()
    for start, length, ref_index, ref_start in substrings.factorize(
        target, references, width
    ):
        assert (
            length >= width
            and target[start : start + length]
            == references[ref_index][ref_start : ref_start + length]
        )
        covered_starts |= set(range(start, start + length - width + 1))
    assert covered_starts == {
        start
        for start, ngram in enumerate(word_ngrams(target, width))
        if ngram in reference_ngrams
    }


def test_finds_ngram_spanning_greedy_factor_boundary():
    factors = substrings.factorize(list("abcdef"), [list("abcde"), list("def")], 3)
    assert list(factors) == [(0, 5, 0, 0), (3, 3, 1, 0)]


def test_matches_brute_force_for_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(long_text, 0, 200),
        generate_text(0, 12),
        generate_text(0, 13),
        passage.upper(),
    ]
    texts += [
        f"{generate_text(seed, 3 * seed)}\n{passage}\t{generate_text(-seed - 100, 20)}"
        for seed in range(2, 60)
    ]
    texts += [f"{generate_text(99, 200)} {generate_text(99, 200)}"]
    rows = [(7 * i - 40, text) for i, text in enumerate(texts)][::-1]
    assert_matches_brute_force(
        spark, [*rows, rows[0], rows[5], (None, passage), (2**63 - 1, passage)], 13
    )


def test_small_blocks_and_buckets_do_not_affect_results(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(substrings, "REQUESTS_PER_ROW", 4)
    rows = [(seed * 37 % 101, generate_text(seed, seed, 4)) for seed in range(70)]
    assert_matches_brute_force(
        spark, rows, 6, block_windows=5, sizing=PartitionSizing(bucket_records=40)
    )


def test_spans_identify_their_source_and_removal_preserves_remaining_whitespace(spark):
    docs = documents(spark, [(1, "x a b c"), (2, " p\n\na  b\tc q\nr ")])
    spans = substrings.find_duplicate_spans(docs, 3)
    assert to_sorted_tuples(spans.collect()) == [(2, 1, 3, 1, 1)]
    assert (
        substrings.remove_spans(docs, spans).filter("doc_id = 2").first().text
        == " p\n\nq\nr "
    )


def test_spans_are_removed_from_all_rows_with_same_doc_id(spark):
    docs = documents(spark, [(1, "a b c"), (2, "x a b c"), (2, "y z"), (2, None)])
    cleaned = substrings.remove_spans(docs, substrings.find_duplicate_spans(docs, 3))
    assert {row.text for row in cleaned.collect()} == {"a b c", "x ", "y ", None}


def test_repeated_passage_is_indexed_once_per_batch():
    batch = pa.record_batch(
        {"doc_id": np.arange(500), "text": [generate_text(0, 100)] * 500}
    )
    assert substrings._build_index_entries(batch, 13, 128).shape[1] == 88 + 500


def test_reference_block_lookup_shuffles_postings_once(spark):
    docs = documents(spark, [(3, "x y a b"), (1, "p a b a b"), (2, "a b"), (4, "")])
    reference_blocks = substrings._find_reference_blocks(
        docs.select("doc_id", "text"), 2, 1, PartitionSizing()
    )
    plan = get_physical_plan(reference_blocks)
    assert (
        plan.count("MapInArrow") == 1
        and plan.partition("Window")[2].count("Exchange") == 1
    )
    assert to_sorted_tuples(reference_blocks.collect()) == [(2, 0, 1, 1), (3, 2, 1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 13)
