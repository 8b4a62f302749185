"""Distribute exact quotas across shards as a global random shuffle would, without performing that shuffle.

The root holds all draws from every source. Each node assigns a multivariate hypergeometric sample of its draws
to its left child and the remainder to its right child (Sanders et al., 2018). A node stores each source's draws
as an index range, so none are lost or duplicated. Implemented entirely with hash-seeded Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.tables import get_shuffle_partitions, checkpoint_to_parquet

_LEVELS_PER_JOB = 8


def _gumbel_noise(key: Column, outcome: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(key, outcome), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def sample_hypergeometric(
    population: Column, successes: Column, sample_size: Column, key: Column
) -> Column:
    """Sample how many ``successes`` occur in ``sample_size`` draws without replacement. Deterministic per ``key``.

    A single pass derives each probability from the previous one and selects an outcome with the Gumbel-max trick.
    Outcomes whose probability is at most 1e-21 by Hoeffding's bound are skipped.
    """
    mean = sample_size.cast("double") * successes / greatest(population, lit(1))
    max_deviation = 5 * sqrt(least(successes, sample_size)) + 1
    lower_bound = greatest(
        lit(0), sample_size + successes - population, floor(mean - max_deviation)
    )
    upper_bound = least(successes, sample_size, ceil(mean + max_deviation))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        best = greatest(
            acc.best,
            make_candidate(acc.log_weight + _gumbel_noise(key, outcome), outcome),
        )
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (sample_size - outcome)
            / (population - successes - sample_size + outcome + 1)
        )
        return make_state(acc.log_weight + log(ratio), best)

    initial_state = make_state(lit(0.0), make_candidate(lit(-math.inf), lower_bound))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_state
    ).best.outcome


def _sample_multivariate_hypergeometric(
    population: Column, sample_size: Column, key: Column
) -> Column:
    """Split ``sample_size`` across the node's ranges, sampling each source's count conditional on the previous ones."""

    def make_state(
        remaining_population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return struct(
            remaining_population.alias("left"),
            remaining_draws.alias("wanted"),
            counts.alias("counts"),
        )

    def sample_source(acc: Column, source: Column) -> Column:
        count = sample_hypergeometric(
            acc.left, source.n_draws, acc.wanted, xxhash64(key, source.source_no)
        )
        return transform(
            array(count),
            lambda n: make_state(
                acc.left - source.n_draws, acc.wanted - n, array_append(acc.counts, n)
            ),
        )[0]

    return aggregate(
        "ranges",
        make_state(population, sample_size, array().cast("array<long>")),
        sample_source,
    ).counts


def _children(nodes: DataFrame, shard_draws: int, seed: int) -> DataFrame:
    """Return the next tree level. A single-shard node becomes its own left child and has no right child."""
    left_shards_sql = f"(n_draws + {2 * shard_draws - 1}L) DIV {2 * shard_draws}L"
    sized_df = nodes.selectExpr(
        "*",
        f"{left_shards_sql} AS n_shards",
        f"least(n_draws, n_shards * {shard_draws}) AS n_left",
    )
    counts = _sample_multivariate_hypergeometric(
        col("n_draws"), col("n_left"), xxhash64(lit(seed), "shard", "n_draws")
    )
    children_sql = """inline(array(
        struct(shard, n_left AS n_draws,
            zip_with(ranges, counts, (r, n) -> struct(r.source_no, r.first_draw, n AS n_draws)) AS ranges),
        struct(shard + n_shards AS shard, n_draws - n_left AS n_draws,
            zip_with(ranges, counts, (r, n) ->
                struct(r.source_no, r.first_draw + n AS first_draw, r.n_draws - n AS n_draws)) AS ranges)))"""
    children_df = (
        sized_df.withColumn("counts", counts)
        .selectExpr(children_sql)
        .filter("n_draws > 0")
    )
    return children_df.withColumn(
        "ranges", F.filter("ranges", lambda source: source.n_draws > 0)
    )


def assign_draws_to_shards(quotas: DataFrame, shard_draws: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each ``draw`` in ``[0, n_draws)`` for each ``source_no`` in materialized ``quotas``.

    Every shard except the last gets exactly ``shard_draws`` draws. Each node is one row with an entry per source
    that has draws in it, so no level below the root has more entries than the total number of draws.
    """
    ranges = sort_array(
        collect_list(
            struct("source_no", lit(0).cast("long").alias("first_draw"), "n_draws")
        )
    )
    n_partitions = get_shuffle_partitions(quotas)
    total_draws = quotas.agg(F.sum("n_draws")).first()[0] or 0
    nodes = quotas.agg(
        lit(0).cast("long").alias("shard"),
        F.sum("n_draws").alias("n_draws"),
        ranges.alias("ranges"),
    )
    for level in range(1, (max(total_draws - 1, 0) // shard_draws).bit_length() + 1):
        nodes = _children(nodes, shard_draws, seed)
        if level % _LEVELS_PER_JOB == 0:
            nodes = checkpoint_to_parquet(nodes).repartition(n_partitions, "shard")
    leaves = (
        nodes.selectExpr("shard", "inline(ranges)")
        .filter("n_draws > 0")
        .repartition(n_partitions, "shard")
    )
    return leaves.selectExpr(
        "shard",
        "source_no",
        "explode(sequence(first_draw, first_draw + n_draws - 1)) AS draw",
    )
