from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from shelfcast.llm import packing
from tests.llm.corpora import to_sorted_tuples, get_physical_plan, with_clashing_columns


def make_encoded_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(2)
    )


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(size)
        else:
            loads[loads.index(best_fit_load)] += size
    bins = packing.best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)


@pytest.mark.parametrize(
    "layout", [packing.SequenceLayout(999, 16), packing.SequenceLayout(70_000, 64)]
)
def test_shards_contain_each_token_once_with_lengths_and_position_ids(
    spark, tmp_path, layout
):
    rng = random.Random(0)
    lengths = [
        *(rng.randrange(40) for _ in range(300)),
        layout.length - 1,
        layout.length,
        50_000,
    ]
    rows = [
        (i, [rng.randrange(layout.end_id) for _ in range(length)])
        for i, length in enumerate(lengths)
    ]
    rows += [(None, [1, 2]), (900, None), rows[5]]
    sequences = packing.pack(make_encoded_df(spark, rows), layout)
    assert "Exchange" not in get_physical_plan(sequences)
    written = packing.write_packed(sequences, str(tmp_path / "out [1]")).collect()

    segments = []
    for row in written:
        ids, positions = (
            np.frombuffer(buffer, layout.id_type).tolist()
            for buffer in (row.input_ids, row.position_ids)
        )
        padding = layout.length - row.n_tokens
        assert ids[row.n_tokens :] == [layout.end_id] * padding
        assert (
            positions
            == [
                pos
                for start, end in pairwise(row.cu_seqlens)
                for pos in range(end - start)
            ]
            + [0] * padding
        )
        segment_tokens = (ids[start:end] for start, end in pairwise(row.cu_seqlens))
        segments += zip(row.doc_ids, row.doc_offsets, segment_tokens, strict=True)
    rows_with_eos = [(doc_id, [*(ids or []), layout.end_id]) for doc_id, ids in rows]
    length = layout.length
    expected = [
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in rows_with_eos
        for offset in range(0, len(ids), length)
    ]
    assert to_sorted_tuples(segments) == to_sorted_tuples(expected)
    assert sum(row.n_tokens for row in written) > 0.99 * layout.length * len(written)

    shards = [
        packing.read_shard(str(path), layout)
        for path in (tmp_path / "out [1]").glob("*.parquet")
    ]
    assert sorted(ids.tobytes() for shard in shards for ids in shard[0]) == sorted(
        row.input_ids for row in written
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        packing.write_packed(
            packing.pack(make_encoded_df(spark, []), packing.SequenceLayout(9)),
            str(tmp_path / "out"),
        ).count()
        == 0
    )


def test_rejects_out_of_range_token_id(spark):
    with pytest.raises(PythonException, match="below the end id"):
        packing.pack(
            make_encoded_df(spark, [(1, [70_000])]), packing.SequenceLayout(999)
        ).collect()
