from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jaccard
from shelfcast.llm.components import connected_components
from shelfcast.llm.postings import PartitionSizing
from shelfcast.llm.prefixes import prefix_signatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    to_sorted_tuples,
    get_physical_plan,
    generate_text,
    split_words,
)


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(shingle_sets, threshold):
    return [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if _is_similar(shingle_sets[a], shingle_sets[b], threshold)
    ]


def _is_similar(left, right, threshold):
    return (
        0
        < len(left & right)
        >= threshold * (len(left) + len(right) - len(left & right))
    )


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def assert_matches_brute_force(spark, rows, similarity):
    shingle_sets = {
        doc_id: get_shingles(text, similarity.width) for doc_id, text in rows
    }
    roots = find_component_roots(
        shingle_sets, all_links(shingle_sets, similarity.ratio)
    )
    actual = jaccard.find_similar_groups(documents(spark, rows), similarity).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


def generate_near_duplicates():
    """Generate texts by applying a few edits to earlier ones, so that many pairs fall near any similarity threshold."""
    rng = random.Random(0)
    texts = [generate_text(seed, 4 + 9 * seed, 40) for seed in range(14)]
    for seed in range(400):
        texts.append(mutate_text(rng.choice(texts), seed, rng.randrange(1, 6)))
    return [(i * 211 % 1009 - 300, text) for i, text in enumerate(texts)]


@settings(max_examples=400, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.sampled_from(["1/10", "1/2", "4/5", "17/20", "1"]),
)
def test_sets_at_threshold_share_a_signature_within_both_size_bounds(
    seed, n_common, threshold
):
    rng, threshold = random.Random(seed), Fraction(threshold)
    tokens = sorted(
        (rng.choice([2, 50, 50, 5000]), rng.getrandbits(62))
        for _ in range(int(n_common / threshold))
    )
    n_unshared = len(tokens) - n_common
    skew = rng.choice([0, 0.5, 1])
    unshared = rng.choice([tokens[:n_unshared], rng.sample(tokens, n_unshared)])
    missing_from = {token: rng.random() < skew for token in unshared}
    sets = [
        [token for token in tokens if missing_from.get(token) is not side]
        for side in (True, False)
    ]
    left, right = (
        prefix_signatures(
            [t for _, t in token_set],
            [n for n, _ in token_set],
            len(token_set),
            threshold,
        )
        for token_set in sets
    )
    assert any(
        left[key] >= len(sets[1]) and right[key] >= len(sets[0])
        for key in left.keys() & right.keys()
    )


def test_frequent_tokens_are_indexed_in_a_linear_number_of_combinations():
    rng = random.Random(0)
    tokens = [rng.getrandbits(62) for _ in range(20_000)]
    rare, frequent = (
        prefix_signatures(tokens, [n] * len(tokens), len(tokens), Fraction(4, 5))
        for n in (2, 5000)
    )
    assert list(rare) == tokens[:4001]
    assert not frequent.keys() & set(tokens) and len(frequent) < 4 * len(tokens)


def test_groups_match_brute_force_for_near_duplicates_and_edge_cases(spark):
    long_text = generate_text(7, 100_000)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "É",
        "é",
        long_text,
        mutate_text(long_text, 0, 900),
    ]
    threshold_cases = [
        generate_text(8, 23),
        generate_text(8, 20),
        generate_text(9, 103),
        generate_text(9, 87),
    ]
    rows = [
        *generate_near_duplicates(),
        *enumerate([*edge_cases, *threshold_cases], 2000),
    ]
    assert_matches_brute_force(
        spark, [*rows, *rows[:30]], jaccard.SimilaritySettings(4, 0.85)
    )


def test_token_combinations_slicing_and_small_buckets_do_not_affect_results(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(jaccard, "SETS_PER_SLICE", 3)
    monkeypatch.setattr(jaccard, "MAX_SALTED_SHINGLES", 50)
    assert_matches_brute_force(
        spark,
        generate_near_duplicates(),
        jaccard.SimilaritySettings(
            2, 0.9, (3, 20), PartitionSizing(bucket_records=500)
        ),
    )


def test_shingle_counting_shuffles_postings_once(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "a e"), (4, "f")]).select(
        "doc_id", "text"
    )
    (common_shingle,), _ = jaccard._build_shingle_sets(pa.array(["a"]), 1)
    salted = spark.createDataFrame(
        [(int(common_shingle), 9)], "shingle long, n_texts long"
    )
    shared = jaccard._find_shared_shingles(
        docs, salted, 9, jaccard.SimilaritySettings(1)
    )
    plan = get_physical_plan(shared)
    assert (
        plan.count("MapInArrow") == 1
        and plan.partition("Window")[2].count(" Exchange") == 1
    )
    frequencies = shared.selectExpr("doc_id", "sort_array(shared.frequency)")
    assert to_sorted_tuples(frequencies.collect()) == [
        (1, [2, 9]),
        (2, [2, 9]),
        (3, [9]),
    ]


def test_similarity_join_finds_all_pairs(spark):
    shingle_sets = {
        doc_id: get_shingles(text, 5) for doc_id, text in generate_near_duplicates()
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    members, pairs = jaccard.find_similar_pairs(
        documents(spark, generate_near_duplicates())
    )
    class_ids = {
        doc_id: canonical_ids[shingles] if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }
    assert dict(members.select("doc_id", "class_id").collect()) == class_ids
    expected = all_links(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, Fraction(4, 5)
    )
    assert sorted(row[:2] for row in pairs.collect()) == expected


def test_large_near_duplicate_group_needs_a_linear_number_of_comparisons(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    rows = [
        (i, f"{mutate_text(generate_text(0, 150), i, 1)} own{i}") for i in range(2000)
    ]
    assert jaccard.find_similar_groups(documents(spark, rows)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(candidate_counts) < 25 * len(rows)


def test_drop_near_duplicates_handles_null_and_duplicate_ids(spark):
    text = generate_text(0, 100)
    rows = [
        (None, text),
        (1, text),
        (1, "short"),
        (2, f"{text} more"),
        (2, "x"),
        (3, None),
        (4, None),
    ]
    docs = documents(spark, rows)
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id").collect()) == [
        (1,),
        (1,),
        (3,),
        (4,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], jaccard.SimilaritySettings())


@pytest.mark.parametrize("links_per_task", [150, 10**6])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:99], nodes[1:100], strict=True),
        *((nodes[100], node) for node in nodes[100:]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), links_per_task
    ).collect()
    assert sorted(actual) == sorted(
        (node, root)
        for node, root in find_component_roots(nodes, edges).items()
        if node != root
    )
