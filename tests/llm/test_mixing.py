from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from shelfcast.llm import mixing, splitting_tree
from shelfcast.llm.splitting_tree import assign_draws_to_shards, sample_hypergeometric
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    get_physical_plan,
    split_words,
)

WEIGHTS = {"big": 1, "small": 50, "Mid": 2, None: 1, "blank": 3}
SETTINGS = mixing.MixSettings(budget=0.9, max_epochs=3, block_words=16, shard_blocks=50)


def make_numbered_words(doc_id, n_words):
    return "\n".join(f"{doc_id}:{pos}" for pos in range(n_words))


@pytest.fixture(scope="module")
def rows():
    sources = (
        ["big"] * 200
        + ["small"] * 5
        + ["Mid"] * 120
        + [None] * 90
        + ["unweighted"] * 10
    )
    rows = [
        (i, make_numbered_words(i, i * 7 % 60), source)
        for i, source in enumerate(sources)
    ]
    rows += [(900 + i, text, "small") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    return [
        *rows,
        rows[201],
        (None, "x y", "small"),
        (998, None, "blank"),
        (999, make_numbered_words(999, 9000), "big"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, rows, ", source string").withColumn(
        "n_chars", length("text").cast("long")
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.plan_mix(docs, mixing.weights_by_name(WEIGHTS), SETTINGS)


def compute_expected_targets(sizes):
    targets, uncapped = dict.fromkeys(sizes, 0.0), set(WEIGHTS)
    while uncapped:
        remaining_budget = SETTINGS.budget * sum(sizes.values()) - sum(
            targets[name] for name in sizes if name not in uncapped
        )
        targets |= {
            name: remaining_budget
            * WEIGHTS[name]
            / sum(WEIGHTS[other] for other in uncapped)
            for name in uncapped
        }
        over_cap = {
            name
            for name in uncapped
            if targets[name] > SETTINGS.max_epochs * sizes[name]
        }
        targets |= {name: SETTINGS.max_epochs * sizes[name] for name in over_cap}
        uncapped = uncapped - over_cap if over_cap else set()
    return targets


def test_each_source_meets_its_target_word_count_exactly(rows, mix):
    planned = mix.documents.collect()
    sizes = Counter()
    sampled_counts = Counter()
    expected_sizes = (
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    assert to_sorted_tuples(row[:3] for row in planned) == to_sorted_tuples(
        expected_sizes
    )
    for row in planned:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert sampled_counts == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    for row in planned:
        epochs = row.target / max(row.source_size, 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


def test_materialized_texts_match_planned_word_counts(docs, mix):
    mixed = mixing.materialize_mix(docs, mix)
    assert mixed.dtypes == docs.dtypes and "Python" not in get_physical_plan(mixed)
    original_texts = dict(docs.select("doc_id", "text").collect())
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed.collect():
        assert row.text in original_texts[row.doc_id] and row.n_chars == len(row.text)
        actual_counts[row.doc_id] += len(split_words(row.text))
    for row in mix.documents.collect():
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts


def test_words_are_sampled_without_replacement_within_an_epoch(mix):
    words = mix.pieces.selectExpr(
        "row_hash", "epoch", "explode(sequence(place, place + n_words - 1))"
    )
    assert words.count() == words.distinct().count()


def test_mix_plan_is_independent_of_partitioning_and_join_strategy(
    docs, mix, without_broadcasts
):
    repartitioned_mix = mixing.plan_mix(
        docs.repartition(5), mixing.weights_by_name(WEIGHTS), SETTINGS
    )
    assert to_sorted_tuples(repartitioned_mix.pieces.collect()) == to_sorted_tuples(
        mix.pieces.collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows, ", source string")
    mix = mixing.plan_mix(docs, lit(1))
    assert [row[2:] for row in mix.documents.collect()] == [(0, 0, 0.0, 0)] * len(rows)
    assert mixing.materialize_mix(docs, mix).count() == 0


@pytest.mark.parametrize(
    ("population", "marked", "drawn"),
    [(10, 7, 6), (5000, 1500, 2500), (5, 5, 2), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    sizes = (lit(size).cast("long") for size in (population, marked, drawn))
    samples = np.array(
        spark.range(4000).select(sample_hypergeometric(*sizes, col("id"))).collect()
    ).ravel()
    combination_counts = [
        math.comb(marked, k) * math.comb(population - marked, drawn - k)
        for k in range(drawn + 1)
    ]
    expected_cdf = np.cumsum(
        [count / math.comb(population, drawn) for count in combination_counts]
    )
    assert (
        np.abs(
            np.cumsum(np.bincount(samples, minlength=drawn + 1)) / len(samples)
            - expected_cdf
        ).max()
        < 0.03
    )


def test_deep_tree_assigns_each_draw_once_and_fills_shards(spark):
    quotas = [(0, 4000), (1, 0), (2, 1999), (3, 4)]
    assignments = assign_draws_to_shards(
        spark.createDataFrame(quotas, "source_no int, n_draws long"), 10, seed=1
    ).collect()
    assert sorted(row[1:] for row in assignments) == [
        (source, draw) for source, quota in quotas for draw in range(quota)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(
        range(600), 10
    ) | {600: 3}
    assert np.bincount(
        [row.shard for row in assignments if row.source_no == 0]
    ).var() == pytest.approx(20 / 9, rel=0.2)


def test_tree_size_scales_with_draws_not_shards_times_sources(spark, monkeypatch):
    levels = []
    original_children = splitting_tree._children
    monkeypatch.setattr(
        splitting_tree,
        "_children",
        lambda *args: levels.append(original_children(*args)) or levels[-1],
    )
    assignments = assign_draws_to_shards(
        spark.range(64).selectExpr("int(id) AS source_no", "id % 2 AS n_draws"),
        4,
        seed=0,
    ).collect()
    assert sorted(row.source_no for row in assignments) == list(range(1, 64, 2))
    assert [len(node.ranges) for node in levels[-1].collect()] == [4] * 8
