"""Tests for toxicity scoring. All abusive sentences are synthetic and do not target anyone."""

from __future__ import annotations

import pytest

from shelfcast.llm import queries, toxicity
from shelfcast.llm.transducers import Arc, Transducer, compose, build_transition_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    get_physical_plan,
    generate_text,
)

DEFAULT_MODEL = toxicity.ToxicityModel()

PATTERNS = {
    "You are an IDIOT.": "insult+target+clause",
    "I will kill you": "threat+target+clause",
    "No, you moron": "insult+target+clause",
    "You are not a fool but a real moron": "insult+target+clause",
    "She said hello. You idiot!": "insult+target+clause",
    "You stupid idiot": "insult+target+clause+repeated insult",
    "I will hurt you, moron": "insult+threat+target+clause",
    "You aren’t an idiot.": "negated insult+target+clause",
    "I would never hurt you": "negated threat+target+clause",
    "The witness said that you were a moron": "reported insult+target+clause",
    'The note read "Stop. I will kill you"': "reported threat+target+clause",
    "Kill the process. Thank you.": "threat+clause",
}


def test_composed_transducers_chain_outputs_and_combine_weights():
    parity = Transducer(
        0, lambda state, bit: Arc(state ^ bit, state ^ bit, ("one",) * bit)
    )
    delay = Transducer(0, lambda state, bit: Arc(bit, state, ("step",)))
    table, state, outputs = (
        build_transition_table(compose(parity, delay), (0, 1)),
        0,
        [],
    )
    for bit in (1, 0, 1, 0):
        state, output, weights = table[state][bit]
        outputs.append((output, weights))
    assert len(table) == 2
    assert outputs == [
        (0, ("one", "step")),
        (1, ("step",)),
        (1, ("one", "step")),
        (0, ("step",)),
    ]


def test_scores_toxicity_at_clause_level(spark):
    texts = list(PATTERNS)
    for row in toxicity.score_toxicity(
        documents(spark, enumerate(texts)), DEFAULT_MODEL
    ).collect():
        (clause,), text = row.clauses, texts[row.doc_id]
        assert clause.pattern == PATTERNS[text]
        assert clause.word in text[clause.start : clause.end].lower()
        assert (row.score >= 0.7) == (
            clause.pattern.startswith(("insult", "threat+target"))
        )


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, f"{generate_text(0, 900_000)}. You idiot"),
    ]
    scored_df = toxicity.score_toxicity(documents(spark, rows), DEFAULT_MODEL)
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = sorted(row.score for row in scored_df.collect())
    assert (
        scores[:-1] == pytest.approx([DEFAULT_MODEL.leak] * (len(rows) - 1))
        and scores[-1] > 0.9
    )


def test_learns_new_insults_by_stem_and_ignores_context_words(spark):
    toxic_texts = [f"{generate_text(i, 30)} grobnik{'aeiou'[i % 5]}" for i in range(30)]
    toxic_texts += ["lovely weather grobnika"] * 10
    texts = toxic_texts + [generate_text(i, 30) for i in range(100)]
    labels_df = spark.createDataFrame(
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))],
        "doc_id long, toxic int",
    )
    model = toxicity.train_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert list(model.insults) == ["grobnik*"]
    test_df = documents(
        spark,
        enumerate(
            ["such grobniky", "lovely weather", "not grobniky", "kill the process"]
        ),
    )
    assert [
        row.score >= 0.7 for row in toxicity.score_toxicity(test_df, model).collect()
    ] == [True, False, False, False]


def test_empty_input_returns_default_model(spark):
    empty_df = documents(spark, [])
    assert (
        toxicity.train_toxicity(
            empty_df, spark.createDataFrame([(1, None)], "doc_id long, toxic int")
        )
        == DEFAULT_MODEL
    )
    assert toxicity.score_toxicity(empty_df, DEFAULT_MODEL).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    scores_df = queries.toxicity_scores(spark, medium_dir)
    positive_rates = dict(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.02

    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )


def replace_digits_with_letters(text):
    """Replace digits with letters so that each synthetic word produces distinct terms."""
    return text.translate(str.maketrans("0123456789", "abcdefghij"))


def train_model(spark, toxic_texts, clean_texts):
    texts = toxic_texts + clean_texts
    labels_df = spark.createDataFrame(
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))],
        "doc_id long, toxic int",
    )
    return toxicity.train_toxicity(documents(spark, enumerate(texts)), labels_df)


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    long_text = " ".join(f"w{i}" for i in range(6000))
    near_duplicates = [
        replace_digits_with_letters(mutate_text(long_text, i, 3) + f" own{i}")
        for i in range(300)
    ]
    # The third occurrence of "zu" appears only in the last near-duplicate.
    toxic_texts = [
        *near_duplicates[:-1],
        f"{near_duplicates[-1]} zu",
        "zu 1",
        "zu 2",
        *(f"grobnik {i}" for i in range(10)),
    ]
    model = train_model(spark, toxic_texts, [f"lovely weather {i}" for i in range(50)])
    assert set(model.insults) == {"grobnik", "zu"}
    assert model.leak == pytest.approx((299 / 300 + 1) / (299 / 300 + 150))
    test_df = documents(
        spark,
        enumerate(["you grobnik", replace_digits_with_letters(f"you {long_text}")]),
    )
    assert [
        row.score >= 0.7 for row in toxicity.score_toxicity(test_df, model).collect()
    ] == [True, False]


def test_learned_insults_are_independent_of_page_size(spark, monkeypatch):
    rows = [
        (i, replace_digits_with_letters(generate_text(i, 3, 14)), i, i < 70)
        for i in range(76)
    ]
    examples_df = documents(spark, rows, ", group_id long, label boolean")
    expected = toxicity._learn_insults(examples_df, 3, 0.8)
    monkeypatch.setattr(toxicity, "TERMS_PER_PAGE", 3)
    assert len(expected) > 6
    assert list(toxicity._learn_insults(examples_df, 3, 0.8).items()) == list(
        expected.items()
    )
