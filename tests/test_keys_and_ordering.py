from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfcast.operators import keys
from shelfcast.operators.keys import (
    deduplicate_by_key,
    find_duplicates,
    prefilter_by_keys,
)
from shelfcast.operators.ordering import (
    describe,
    with_row_number,
    with_increasing_ids,
    with_running_total,
)
from tests.building import make_df, collect_tuples


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Prevent Spark from coalescing these small inputs into one partition or broadcasting them."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where key -1 has a third of the rows and most other keys have two rows."""
    columns = (
        "id",
        "IF(id % 3 = 0, -1, id DIV 3) AS key",
        "IF(id % 2 = 0, NULL, -id) AS value",
    )
    return spark.range(9_000).selectExpr(*columns)


def test_deduplicated_rows_and_duplicates_are_complementary(hot_rows):
    rows = collect_tuples(hot_rows)
    first_by_key = {key: (row_id, key, value) for row_id, key, value in reversed(rows)}
    expected_duplicates = [
        (*row, first_by_key[row[1]][0], first_by_key[row[1]][2])
        for row in rows
        if row != first_by_key[row[1]]
    ]
    assert collect_tuples(deduplicate_by_key(hot_rows, ["key"], ["id"])) == sorted(
        first_by_key.values()
    )
    duplicates_df = find_duplicates(hot_rows, ["key"], ["id"])
    assert (
        collect_tuples(
            duplicates_df.selectExpr(
                "id", "key", "value", "kept.id AS kept_id", "kept.value AS kept_value"
            )
        )
        == expected_duplicates
    )


def test_hot_key_duplicates_are_balanced_across_partitions(hot_rows):
    duplicates_df = find_duplicates(hot_rows, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        count
        for (count,) in collect_tuples(
            duplicates_df.filter("key = -1").groupBy("task").count(), "count"
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * min(partition_sizes)


def test_keys_are_broadcast_only_within_size_limit(spark, monkeypatch):
    large_df = spark.range(1_000)
    keys_df = spark.range(10, 15, step=2)
    assert collect_tuples(prefilter_by_keys(large_df, keys_df)) == [(10,), (12,), (14,)]
    assert prefilter_by_keys(large_df, keys_df.limit(0)).isEmpty()
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", 100)
    assert collect_tuples(prefilter_by_keys(large_df, keys_df)) == [
        (10,),
        (11,),
        (12,),
        (13,),
        (14,),
    ]


def test_row_numbers_and_running_totals_span_partitions(spark):
    rng = Random(1)
    rows = [
        (f"{number:x}", rng.randint(-5, 5))
        for number in rng.sample(range(10**6), 2_000)
    ]
    sorted_rows = sorted(rows, reverse=True)
    df = make_df(spark, "name string, weight long", rows)
    order_by = [desc("name")]

    row_numbers = collect_tuples(
        with_row_number(df, order_by, "position"), "position", "name"
    )
    totals = collect_tuples(
        with_running_total(df, order_by, col("weight"), "total"), "name", "total"
    )

    assert row_numbers == [
        (row_number, name) for row_number, (name, _) in enumerate(sorted_rows, start=1)
    ]
    assert [total for _, total in reversed(totals)] == list(
        accumulate(weight for _, weight in sorted_rows)
    )


def test_ids_increase_in_sort_order_across_partitions(spark):
    df = spark.range(2_000).selectExpr("hash(id) AS major", "id AS minor")
    ids = [
        row_id
        for *_, row_id in sorted(
            with_increasing_ids(df, ["major", "minor"], 2**40).collect()
        )
    ]
    assert ids[0] == 2**40 + 1 and ids == sorted(set(ids))


@pytest.mark.parametrize("size", [1, 2, 7, 3_000])
def test_quantiles_are_exact(spark, size):
    rng = Random(size)
    values = [
        rng.choice([0.0, rng.expovariate(0.1), rng.random()]) for _ in range(size)
    ]
    quantiles = {"low": 0.0, "p25": 0.25, "p90": 0.9, "high": 1.0}
    summary = describe(
        make_df(spark, "x double", [(value,) for value in [*values, None]]),
        "x",
        quantiles,
    ).first()
    assert (summary.n, summary.min, summary.max) == (size, min(values), max(values))
    assert [summary[name] for name in quantiles] == pytest.approx(
        np.quantile(values, list(quantiles.values())), rel=1e-12
    )
    assert summary.std == (pytest.approx(np.std(values, ddof=1)) if size > 1 else None)
