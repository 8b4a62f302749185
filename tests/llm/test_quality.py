from __future__ import annotations

from collections import Counter

import numpy as np

from shelfcast.llm import quality
from shelfcast.llm.decision_list import Condition, Rule, learn_rules
from shelfcast.llm.queries import read_table
from shelfcast.llm.tables import sample_labelled_docs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    get_physical_plan,
    generate_text,
    split_words,
)


def compute_expected_statistics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
        not base_failed,
    )


def test_statistics_and_base_rules_match_reference_implementation(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a|b\n \na|b\n \na|b\r\n<#>",
        generate_text(3, 49),
        generate_text(3, 50),
        generate_text(4, 800_000, 90),
    ]
    texts += [
        half_repeated,
        half_repeated.replace(generate_text(2, 50), generate_text(2, 49)),
    ]
    texts += [
        generate_text(seed, 80, 3 + seed).replace("w1 ", "\n") for seed in range(20)
    ]
    rows = [*enumerate(texts), (None, generate_text(5, 60)), (3, "one")]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    evaluated = quality.evaluate_quality(documents(spark, rows), []).select(*columns)
    assert to_sorted_tuples(evaluated.collect()) == to_sorted_tuples(
        (doc_id, *compute_expected_statistics(text)) for doc_id, text in rows
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    train, test = ({name: rng.random(4000) for name in "abcd"} for _ in range(2))

    def compute_true_labels(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_rules(train, compute_true_labels(train) ^ (rng.random(4000) < 0.03))
    assert len(rules) <= 4
    assert {"a", "b"} in [
        {condition.feature for condition in rule.conditions} for rule in rules
    ]
    assert (
        np.mean(
            np.logical_or.reduce([rule.holds(test) for rule in rules])
            == compute_true_labels(test)
        )
        > 0.98
    )


def test_learns_no_rules_from_constant_features_or_labels():
    assert learn_rules({"a": np.zeros(20)}, np.arange(20) % 2 == 0) == []
    assert learn_rules({"a": np.arange(20.0)}, np.ones(20, bool)) == []


def test_learned_rules_generalize_to_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    evaluated = (
        quality.evaluate_quality(docs, rules)
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        evaluated.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.15


def test_reports_first_matching_rule_and_drops_matching_rows(spark):
    rules = [
        Rule((Condition("n_words", ">", 70),)),
        Rule((Condition("n_words", ">", 60),)),
    ]
    docs = documents(
        spark, [(length, generate_text(0, length)) for length in (10, 60, 65, 80)]
    )
    reasons = dict(
        quality.evaluate_quality(docs, rules).select("doc_id", "rule").collect()
    )
    assert reasons == {
        10: "n_words <= 49",
        60: None,
        65: "n_words > 60",
        80: "n_words > 70",
    }
    filtered = quality.drop_low_quality(docs, rules)
    assert (
        filtered.columns == docs.columns
        and filtered.collect() == docs.filter("doc_id = 60").collect()
    )
    assert get_physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered)


def test_handles_conflicting_and_missing_labels(spark):
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 0), (3, 0), (9, 0)],
        "doc_id long, quality int",
    )
    docs = documents(spark, [(1, "b"), (1, "a"), (2, "c"), (None, "d"), (3, None)])
    assert to_sorted_tuples(
        sample_labelled_docs(docs, labels, "quality", 5).collect()
    ) == [(1, True, "a"), (3, False, None)]
    assert sample_labelled_docs(docs, labels, "quality", 1).count() == 1
    assert quality.learn_quality_rules(documents(spark, []), labels) == []
    assert quality.evaluate_quality(documents(spark, []), []).count() == 0
