from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from shelfcast.llm import exact_dedup
from shelfcast.llm.fuse_filter import FuseFilter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    generate_text,
)

TEXTS = [*EDGE_CASE_TEXTS, "a b", "a\n\t b", "a\tb", " a b", "a b ", "A b", "a\u00a0b"]
TEXTS += [generate_text(seed, 2, 3) for seed in range(30)]
ROWS = [(i * 13 % 101 - 20, text) for i, text in enumerate(TEXTS * 2)]
ROWS += [
    (-50, "twice"),
    (-50, "twice"),
    (-50, "other"),
    (300, "twice"),
    (None, "a b"),
    (None, None),
]
ROWS += [
    (-60, generate_text(0, 200_000)),
    (400, generate_text(0, 200_000)),
    (401, generate_text(0, 200_001)),
]


def brute_force_dedup(rows):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]
    for i, (doc_id, text) in enumerate(normalized):
        group = sorted(
            (other_id, j)
            for j, (other_id, other_text) in enumerate(normalized)
            if other_text == text and other_id is not None
        )
        result = (
            (None, 1, True)
            if doc_id is None
            else (group[0][0], len(group), group[0][1] == i)
        )
        yield doc_id, *result, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_low_false_positive_rate(n_keys):
    keys = np.arange(n_keys) * 7919 - 5
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(
        np.arange(100_000) * 7919 + 1
    ).mean() == pytest.approx(1 / 256, rel=0.25)
    assert n_keys < 100_000 or 8 * len(fuse_filter.cells) / n_keys < 9.6


@pytest.mark.parametrize("n_batches", [1, 3])
def test_deduplicate_matches_brute_force_for_any_batch_count(spark, n_batches):
    assert to_sorted_tuples(
        exact_dedup.deduplicate(documents(spark, ROWS), n_batches).collect()
    ) == to_sorted_tuples(brute_force_dedup(ROWS))


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(exact_dedup, "digest_of", lambda text: xxhash64(text) % 3)
    assert to_sorted_tuples(
        exact_dedup.deduplicate(documents(spark, ROWS)).collect()
    ) == to_sorted_tuples(brute_force_dedup(ROWS))


def test_drop_exact_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = (
        row
        for row, result in zip(ROWS, brute_force_dedup(ROWS), strict=True)
        if result[3]
    )
    assert to_sorted_tuples(
        deduplicated.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_reloaded_snapshot_deduplicates_new_batch_and_takes_precedence_over_smaller_ids(
    spark, tmp_path
):
    existing_docs = documents(spark, [(5000 + i, f"text {i}") for i in range(1000)])
    exact_dedup.Snapshot.seal(
        existing_docs,
        exact_dedup.find_keepers(existing_docs),
        str(tmp_path),
        keys_per_filter=100,
    )
    snapshot = exact_dedup.Snapshot(existing_docs, str(tmp_path))
    keepers = exact_dedup.find_keepers(
        documents(spark, [(i, f"text  {i}") for i in range(990, 3000)]), [snapshot]
    )
    assert dict(
        keepers.filter("NOT is_keeper").select("doc_id", "keep_id").collect()
    ) == {i: 5000 + i for i in range(990, 1000)}
    assert 10 <= snapshot.screen(keepers.select("digest")).count() < 40


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.deduplicate(documents(spark, [])).count() == 0
