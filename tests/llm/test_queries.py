from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from shelfcast.llm import queries, queries_sql
from shelfcast.llm.tables import (
    BROADCAST_BYTES_CONF_KEY,
    broadcast_if_small,
    checkpoint_to_parquet,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.llm.test_bpe import make_reference_encoder


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.exact_copies, queries.near_copies]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir),
        run_sql(medium_dir, getattr(queries_sql, query.__name__.upper())),
    )


def test_round_trip_digests(spark, small_dir, vocabulary):
    encode = make_reference_encoder(vocabulary)
    docs = queries.read_table(spark, small_dir, "documents")
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(np.array(encode(text), "<u4")).hexdigest(),
            sha256_hex(text),
        )
        for doc_id, text in docs.select("doc_id", "text").collect()
    ]
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
    n_packed_tokens = (
        queries.packed_sequences(spark, small_dir).groupBy().sum("n_tokens").first()[0]
    )
    assert n_packed_tokens == sum(n_tokens + 1 for _, n_tokens, _, _ in expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.quality_rules, "documents"),
        (queries.source_mix, "documents"),
        (queries.url_verdicts, "pages"),
        (queries.page_languages, "pages"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, small_dir, query, table):
    result_df = query(spark, small_dir)
    input_df = queries.read_table(spark, small_dir, table)
    assert_same_rows(
        result_df.select(result_df.columns[0]), input_df.select(input_df.columns[0])
    )


def test_join_side_is_broadcast_only_within_size_threshold(spark, without_broadcasts):
    spark.conf.set(BROADCAST_BYTES_CONF_KEY, "5000")
    for length, is_broadcast in [(10, True), (1000, False)]:
        right_df = checkpoint_to_parquet(
            spark.range(10).selectExpr(
                "id", f"array(struct(repeat('x', {length}) AS text)) AS texts"
            )
        )
        assert (
            "Broadcast"
            in get_physical_plan(
                spark.range(100).join(broadcast_if_small(right_df), "id")
            )
        ) == is_broadcast


def run_stages(spark, docs, tmp_path):
    spark.createDataFrame([(None, None)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_parquet(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results[1:]]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    text = generate_text(0, 300)
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, text.replace(" ", "\n"), "a"),
        (3, mutate_text(text, 1, 4), "b"),
    ]
    rows += [
        (4, generate_text(4, 50_000), None),
        (5, generate_text(5, 900), "b"),
        (None, generate_text(6, 100), "b"),
    ]
    rows += [(100 + i, edge_case, "a") for i, edge_case in enumerate(EDGE_CASE_TEXTS)]
    filtered, exact_deduped, near_deduped, mixed, tokenized = run_stages(
        spark, documents(spark, rows, ", source string"), tmp_path
    )

    def get_doc_ids(stage_rows):
        return sorted(row.doc_id or 0 for row in stage_rows)

    assert (
        get_doc_ids(filtered),
        get_doc_ids(exact_deduped),
        get_doc_ids(near_deduped),
    ) == ([0, 1, 1, 2, 3, 4, 5], [0, 1, 3, 4, 5], [0, 1, 4, 5])
    assert sum(len(split_words(row.text)) for row in mixed) == 1.5 * 51_300
    assert sorted(row.decoded_sha256 for row in tokenized) == sorted(
        sha256_hex(row.text) for row in mixed
    )


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert (
        run_stages(spark, documents(spark, [], ", source string"), tmp_path) == [[]] * 5
    )


def test_pipeline_runs_end_to_end_on_stored_documents(spark, small_dir):
    assert (
        corpus_pipeline.run(spark, small_dir)
        .filter("n_tokens = size(ids) AND n_tokens > 0")
        .count()
        > 100
    )
