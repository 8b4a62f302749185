"""Toxicity scoring based on clauses matched by the abuse grammar.

A clause's log-odds are the sum of the weights on its transducer path and the weight of its highest-weighted
abusive word. Clause scores are combined into a text score with a noisy OR. Training on labelled documents
learns additional insult terms and fits the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    btrim,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    flatten,
    lit,
    size,
    when,
)

from shelfcast.llm.abuse_grammar import (
    INSULT,
    LINE_END,
    MATCHED,
    OTHER,
    SEED_WEIGHTS,
    SEED_WORDS,
    STOP,
    THREAT,
    build_clause_transducer,
)
from shelfcast.llm.arrays import (
    list_offsets,
    to_list_array,
    dictionary_encode,
    to_python_strings,
    to_struct_array,
)
from shelfcast.llm.batches import apply_arrow_udf
from shelfcast.llm.jaccard import find_similar_groups
from shelfcast.llm.tables import (
    broadcast_if_small,
    sample_labelled_docs,
    checkpoint_to_parquet,
)

MAX_EXAMPLES = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Decay factor: each match in a toxic example scales its support for subsequent terms by this much.
CREDIT_LEFT = 0.6
# Page size for fetching candidate terms. It does not affect which terms are learnt.
TERMS_PER_PAGE = 5_000

_WORD = r"[\p{L}\p{M}]+"
_TOKEN = rf"""{_WORD}(?:'t\b)?|[.!?;,"“”„«»\n]"""
_SEEDED = {
    word: (token_class, 0.0)
    for token_class, words in SEED_WORDS.items()
    for word in words.split()
}
_STRINGS = pa.list_(pa.string())
_CLAUSE_FIELDS = [
    ("start", pa.int32()),
    ("end", pa.int32()),
    ("pattern", pa.string()),
    ("word", pa.string()),
]
_CLAUSES = pa.list_(pa.struct([*_CLAUSE_FIELDS, ("score", pa.float64())]))
_RESULT = """score double,
    clauses array<struct<start: int, end: int, pattern: string, word: string, score: double>>"""


class Clause(NamedTuple):
    """A matched clause: character span, ``+``-joined path weight names, highest-weighted word and probability."""

    start: int
    end: int
    pattern: str
    word: str
    score: float


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters, defaulting to the seed grammar. ``insults`` maps learnt words and stems (ending in ``*``)
    to the log-odds they add to a clause. ``leak`` is the baseline score of a text with no matches.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    leak: float = 0.01


def _word_and_stems(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and normalize apostrophes, preserving character offsets."""
    return pc.replace_substring(
        pc.utf8_lower(pa.array(to_python_strings(texts), pa.string())), "’", "'"
    )


class _Lexicon(dict):
    """A lazily populated mapping from each token to its class and weight."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        super().__init__(_SEEDED)
        self["\n"] = (LINE_END, 0.0)
        self.insults = insults
        abusive_seeds = [
            word
            for word, (token_class, _) in self.items()
            if token_class in (INSULT, THREAT)
        ]
        self.any_abuse = "|".join(
            [*abusive_seeds, *(term.rstrip("*") for term in insults)]
        )

    def learnt_term(self, word: str) -> str | None:
        """Return the longest learnt term matching the word, if any. Seed words always return None."""
        matching_terms = (
            []
            if word in _SEEDED
            else [term for term in _word_and_stems(word) if term in self.insults]
        )
        return max(matching_terms, key=lambda term: len(term.rstrip("*")), default=None)

    def __missing__(self, word: str) -> tuple[str, float]:
        term = self.learnt_term(word)
        self[word] = entry = (INSULT, self.insults[term]) if term else (OTHER, 0.0)
        return entry


def _match_clauses(
    text: str, lexicon: _Lexicon, transitions: list, weights: Mapping[str, float]
) -> Iterator[Clause]:
    state, start, best_match = 0, 0, (-math.inf, "")
    for token in regex.finditer(_TOKEN, text + "\n"):
        token_class, weight = lexicon[token[0]]
        state, output, weight_names = transitions[state][token_class]
        if token_class == OTHER:
            continue
        if token_class in (INSULT, THREAT):
            best_match = max(best_match, (weight, token[0]))
        elif token_class in (STOP, LINE_END):
            if output == MATCHED:
                log_odds = best_match[0] + sum(weights[name] for name in weight_names)
                yield Clause(
                    start,
                    token.start(),
                    "+".join(weight_names),
                    best_match[1],
                    1 / (1 + math.exp(-log_odds)),
                )
            start, best_match = token.end(), (-math.inf, "")


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct column with the toxicity ``score`` (0 to 1) and the matched ``clauses``."""
    transitions = build_clause_transducer()

    def score_texts(texts: pa.Array) -> pa.StructArray:
        lexicon = _Lexicon(model.insults)
        texts = _normalize_text(texts)
        candidates = pc.if_else(
            pc.match_substring_regex(texts, lexicon.any_abuse), texts, ""
        ).to_pylist()
        clauses = [
            (
                list(_match_clauses(text, lexicon, transitions, model.weights))
                if text
                else []
            )
            for text in candidates
        ]
        scores = [
            1 - (1 - model.leak) * math.prod(1 - clause.score for clause in matches)
            for matches in clauses
        ]
        return to_struct_array(
            score=pa.array(scores, pa.float64()), clauses=pa.array(clauses, _CLAUSES)
        )

    return apply_arrow_udf(score_texts, _RESULT, text)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document, returning ``doc_id``, ``score`` and the matched ``clauses``.

    Each input row produces one output row, scored on its text alone. A null or empty text has no clauses and
    scores ``model.leak``. If words tie on weight, the clause reports the last one in code point order.
    """
    return docs_df.select("doc_id", toxicity("text", model).alias("result")).select(
        "doc_id", "result.*"
    )


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and their stems. A stem appears once per distinct word that shares it."""
    words = pa.array(
        [
            set(regex.findall(_WORD, text))
            for text in _normalize_text(texts).to_pylist()
        ],
        _STRINGS,
    )
    codes, vocabulary = dictionary_encode(words.flatten())
    terms = pa.array(map(_word_and_stems, vocabulary.to_pylist()), _STRINGS).take(codes)
    return to_list_array(terms.values, terms.offsets.to_numpy()[list_offsets(words)])


def _find_candidate_terms(
    examples_df: DataFrame, min_support: int, min_precision: float
) -> DataFrame:
    """Return each ``term`` that meets both thresholds, with its ``toxic`` group IDs and ``precision``.

    A term's count in a near-duplicate group is its maximum count in any one of the group's texts.
    """
    with_terms_df = examples_df.withColumn(
        "terms", apply_arrow_udf(_extract_terms, "array<string>", "text")
    )
    exploded_df = with_terms_df.select(
        "label", "group_id", "doc_id", explode("terms").alias("term")
    )
    doc_counts_df = (
        exploded_df.repartition("term")
        .groupBy("term", "label", "group_id", "doc_id")
        .count()
    )
    group_counts_df = doc_counts_df.groupBy("term", "label", "group_id").agg(
        F.max("count").cast("int").alias("n")
    )
    term_stats_df = group_counts_df.groupBy("term").agg(
        flatten(collect_list(when(col("label"), array_repeat("group_id", "n")))).alias(
            "toxic"
        ),
        F.sum("n").alias("n"),
    )
    has_min_support = size(array_distinct("toxic")) >= min_support
    candidates_df = term_stats_df.filter(
        has_min_support & (size("toxic") >= min_precision * col("n"))
    )
    return candidates_df.select(
        "term", "toxic", (size("toxic") / (col("n") + 2)).alias("precision")
    )


@dataclass
class _GreedyCover:
    """Greedy set cover state: the selected ``insults``, the terms they imply and match counts per toxic group."""

    min_support: int
    insults: dict[str, float] = field(default_factory=dict)
    implied: set[str] = field(default_factory=set)
    matches: Counter = field(default_factory=Counter)

    def gain(self, term: str, toxic_group_ids: list[int], precision: float) -> float:
        """Return the term's marginal gain, which never increases as more terms are selected.

        The gain is 0 if the term overlaps a selected term or its discounted support is below ``min_support``.
        """
        if term in self.implied or any(
            variant in self.insults for variant in _word_and_stems(term.rstrip("*"))
        ):
            return 0.0
        support = math.fsum(
            CREDIT_LEFT ** self.matches[group_id] for group_id in set(toxic_group_ids)
        )
        return support * precision if support >= self.min_support else 0.0

    def rank(self, candidate: Row) -> tuple[float, int, str]:
        return -self.gain(*candidate), -len(candidate.term.rstrip("*")), candidate.term

    def add(self, term: str, toxic_group_ids: list[int], precision: float) -> None:
        self.insults[term] = 4 * math.log(precision)
        self.implied.update(_word_and_stems(term.rstrip("*")))
        self.matches.update(toxic_group_ids)


def _fetch_top_candidates(candidates_df: DataFrame, cover: _GreedyCover) -> list[Row]:
    """Re-rank the candidates that still have a positive gain and collect the top page."""

    def compute_gains(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(cover.gain, *(column.to_pylist() for column in columns)), pa.float64()
        )

    eligible_df = candidates_df.withColumn(
        "gain", apply_arrow_udf(compute_gains, "double", *candidates_df.columns)
    ).filter("gain > 0")
    ranked_df = eligible_df.orderBy(
        desc("gain"), F.length(btrim("term", lit("*"))).desc(), "term"
    )
    return ranked_df.limit(TERMS_PER_PAGE).drop("gain").collect()


def _learn_insults(
    examples_df: DataFrame, min_support: int, min_precision: float
) -> dict[str, float]:
    """Greedily select terms that cover the toxic examples and are rare in clean ones, and assign initial weights.

    A near-duplicate group's support decays with each match by an already selected term, which filters out words
    that toxic texts share by chance. A page of candidates is used only while no term outside it can rank higher.
    All candidates are then re-ranked, until none has enough support left.
    """
    candidates_df = checkpoint_to_parquet(
        _find_candidate_terms(examples_df, min_support, min_precision)
    )
    cover = _GreedyCover(min_support)
    while page := _fetch_top_candidates(candidates_df, cover):
        is_last_page, rank_cutoff = len(page) < TERMS_PER_PAGE, max(
            map(cover.rank, page)
        )
        while page := [
            row
            for row in page
            if (
                cover.gain(*row) > 0 if is_last_page else cover.rank(row) <= rank_cutoff
            )
        ]:
            cover.add(*min(page, key=cover.rank))
        if is_last_page:
            break
    return {
        term: weight for term, weight in cover.insults.items() if term not in _SEEDED
    }


def _fit_weights(
    examples_df: DataFrame, model: ToxicityModel, n_iterations: int = 400
) -> ToxicityModel:
    """Fit the noisy OR by resilient backpropagation (Rprop), with a Gaussian prior centred on the current weights."""
    clause_col = explode_outer(toxicity("text", model)["clauses"]).alias("clause")
    matches_df = examples_df.select("doc_id", "label", "share", clause_col)
    match_counts = (
        matches_df.groupBy("doc_id", "label", "share", "clause.pattern", "clause.word")
        .count()
        .collect()
    )
    unmatched_rows = [row for row in match_counts if row.pattern is None]
    false_negative_weight = math.fsum(row.share for row in unmatched_rows if row.label)
    leak = (false_negative_weight + 100 * model.leak) / (
        math.fsum(row.share for row in unmatched_rows) + 100
    )
    matched_rows = sorted(row for row in match_counts if row.pattern)
    if not matched_rows:
        return replace(model, leak=leak)

    doc_ids, labels, sample_weights, patterns, words, counts = map(
        np.array, zip(*matched_rows, strict=True)
    )
    doc_indices = np.unique(doc_ids, return_inverse=True)[1]
    n_path_weights = len(model.weights)
    path_features = np.array(
        [
            [name in pattern.split("+") for name in model.weights]
            for pattern in patterns
        ],
        float,
    )
    lexicon = _Lexicon(model.insults)
    term_to_index = {term: index for index, term in enumerate([*model.insults, None])}
    term_indices = np.array(
        [term_to_index[lexicon.learnt_term(word)] for word in words.tolist()]
    )

    # Use a strong prior for the weight shared by all matches, so evidence on one pattern does not shift unseen ones.
    prior_mean = np.array([*model.weights.values(), *model.insults.values()])
    prior_precision = np.array(
        [100.0 if name == "clause" else 0.25 for name in model.weights]
        + [1.0] * len(model.insults)
    )
    weights = prior_mean.copy()
    step_sizes = np.full(len(prior_mean), 0.1)
    prev_grad = np.zeros(len(prior_mean))
    for _ in range(n_iterations):
        log_odds = (
            path_features @ weights[:n_path_weights]
            + np.append(weights[n_path_weights:], 0.0)[term_indices]
        )
        clean_prob = (1 - leak) * np.exp(
            -np.bincount(doc_indices, counts * np.logaddexp(0, log_odds))
        )[doc_indices]
        log_odds_grad = (
            np.where(labels, clean_prob / (1 - clean_prob), -1.0)
            * sample_weights
            * counts
            / (1 + np.exp(-log_odds))
        )
        grad = (
            np.append(
                log_odds_grad @ path_features,
                np.bincount(term_indices, log_odds_grad, len(term_to_index))[:-1],
            )
            - (weights - prior_mean) * prior_precision
        )
        step_sizes = np.minimum(
            step_sizes * np.where(grad * prev_grad < 0, 0.5, 1.2), 1.0
        )
        weights = weights + step_sizes * np.sign(grad)
        prev_grad = grad
    fitted_weights = weights.round(3).tolist()
    insults = dict(zip(model.insults, fitted_weights[n_path_weights:], strict=True))
    return ToxicityModel(
        insults,
        dict(zip(model.weights, fitted_weights[:n_path_weights], strict=True)),
        leak,
    )


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> ToxicityModel:
    """Train the model on at most ``max_examples`` documents with a ``toxic`` label of 0 or 1 in ``labels_df``.

    Exact duplicates count as one example, as do same-label texts in a near-duplicate group. A word or stem is learnt
    as an insult if it covers ``min_support`` toxic groups at ``min_precision``. With no labels, return the seed model.
    """
    grouped_by_text = sample_labelled_docs(
        docs_df, labels_df, "toxic", max_examples
    ).groupBy("text")
    deduped_df = checkpoint_to_parquet(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        )
    )
    groups_df = find_similar_groups(deduped_df).join(
        deduped_df.select("doc_id", "label"), "doc_id"
    )
    sample_weight_expr = "1 / count(*) OVER (PARTITION BY component_id, label) AS share"
    examples_df = deduped_df.join(
        broadcast_if_small(
            checkpoint_to_parquet(
                groups_df.selectExpr(
                    "doc_id", "component_id AS group_id", sample_weight_expr
                )
            )
        ),
        "doc_id",
    )
    return _fit_weights(
        examples_df,
        ToxicityModel(_learn_insults(examples_df, min_support, min_precision)),
    )
