"""Mix sources to target weights with exact word counts, using only native Spark expressions.

Each source's documents are concatenated in a seeded order and split into blocks of words. Its target becomes a
quota of draws, which the splitting tree assigns to shards. Draw indices map to blocks through one permutation
per epoch, so each epoch samples without replacement. Blocks are then shuffled within each shard.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.sql_text import with_columns
from shelfcast.llm.splitting_tree import assign_draws_to_shards
from shelfcast.llm.tables import (
    broadcast_if_small,
    get_shuffle_partitions,
    checkpoint_to_parquet,
    deduplicate_keys,
)
from shelfcast.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count

_STRIPE_BITS = 12
# Primes larger than any block count, so multiplying by one modulo the block count permutes the blocks.
_STRIDES = (2**61 - 1, 2**62 - 57, 2**63 - 25)


@dataclass(frozen=True)
class MixSettings:
    """The mix contains ``budget`` times the corpus word count, with each source capped at ``max_epochs`` epochs."""

    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "budget must be at least 0; max_epochs, block_words and shard_blocks at least 1"
            )


DEFAULT_SETTINGS = MixSettings()


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that holds metadata only, without document text.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target`` and the words ``taken``. ``pieces`` has one row per document span in a sampled block: ``shard``, the
    block's ``position`` in it, the span's source offset ``place``, ``epoch``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    pieces: DataFrame
    settings: MixSettings


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Build a weight column for ``plan_mix``. Sources missing from ``weights`` get weight 0."""
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)


def _row_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", xxhash64("source"), "text").alias("row_hash")


def _compute_source_quotas(
    doc_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute source targets by water-filling. The unpartitioned windows process only one row per source.

    Sources reach their cap in order of cap / weight. Treating any prefix of that order as capped gives a lower
    bound on the remaining sources' allocation per unit weight, so the true level is the maximum over all prefixes.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = with_columns(
        sources, source_no="row_number() OVER (ORDER BY source NULLS LAST) - 1"
    ).withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "cap": col("source_size") * settings.max_epochs,
        }
    )
    order_clause = "ORDER BY try_divide(cap, weight) NULLS LAST, source_no ROWS BETWEEN"
    capped_words = f"coalesce(sum(cap) OVER ({order_clause} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC NULLS FIRST, source_no DESC)"
    level = f"try_divide(double({settings.budget}) * sum(source_size) OVER () - {capped_words}, {remaining_weight})"
    targets = with_columns(
        with_columns(weighted, level=level),
        target="least(cap, weight * coalesce(max(level) OVER (), 0))",
    )

    def count_blocks(words_expr: str) -> str:
        return (
            f"(({words_expr}) + {settings.block_words - 1}) DIV {settings.block_words}"
        )

    return targets.selectExpr(
        "source",
        "source_no",
        "source_size",
        "target",
        "bigint(round(target)) AS quota",
        f"{count_blocks('source_size')} AS epoch_draws",
        f"IF(quota = 0, 0, quota DIV source_size * epoch_draws + {count_blocks('quota % source_size')}) AS n_draws",
    )


def _with_start_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add ``start``, the document's word offset in its source. Running sums are per stripe, never a whole source."""
    striped = doc_sizes.withColumn("stripe", shiftright("row_hash", 64 - _STRIPE_BITS))
    stripe_sizes = striped.groupBy("source_no", "stripe").agg(
        F.sum("size").alias("size")
    )
    stripe_offset_expr = (
        "sum(size) OVER (PARTITION BY source_no ORDER BY stripe) - size AS before"
    )
    stripe_window = Window.partitionBy("source_no", "stripe").orderBy(
        "row_hash", "doc_id", "size"
    )
    start = (
        col("before")
        + F.sum("size").over(stripe_window.rowsBetween(Window.unboundedPreceding, 0))
        - col("size")
    )
    offsets = broadcast_if_small(
        checkpoint_to_parquet(
            stripe_sizes.selectExpr("source_no", "stripe", stripe_offset_expr)
        )
    )
    return (
        striped.join(offsets, ["source_no", "stripe"])
        .withColumn("start", start)
        .drop("stripe", "before")
    )


def _sample_blocks(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Map each draw to a block and an end offset in its source.

    A source's trailing partial block stays last in each epoch, so only the final draw needs to be truncated.
    """
    block_size = settings.block_words
    seed = settings.seed
    stride = f"decimal(1) * array({', '.join(f'{prime}BD' for prime in _STRIDES)})[int(epoch % {len(_STRIDES)})]"
    permuted_block = f"bigint(pmod({stride} * turn + xxhash64({seed}, source_no, epoch), source_size DIV {block_size}))"
    shard_window = f"PARTITION BY shard ORDER BY xxhash64({seed}, source_no, draw, shard), source_no, draw"
    draws = assign_draws_to_shards(quotas, settings.shard_blocks, seed)
    with_position = with_columns(
        draws, position=f"row_number() OVER ({shard_window}) - 1"
    ).join(broadcast_if_small(quotas), "source_no")
    return with_position.selectExpr(
        "shard",
        "position",
        "source_no",
        "draw DIV epoch_draws AS epoch",
        "draw % epoch_draws AS turn",
        f"IF(turn < source_size DIV {block_size}, {permuted_block}, turn) AS block",
        f"least(source_size, block * {block_size} + least({block_size}, quota - epoch * source_size - turn * {block_size})) AS block_end",
    ).drop("turn")


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = DEFAULT_SETTINGS
) -> MixPlan:
    """Sample document spans and assign them to shards. The plan is deterministic for the same rows and settings.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the source's zero-based index in
    code point order. Null is a separate source that sorts last; a null or negative weight counts as 0. A capped
    source's excess is redistributed to the others, and each source gets its target rounded to the nearest word.

    Every row is a separate document, even with a null or duplicate id. Null and empty texts have size 0 and
    are never sampled. A document may be split at a block boundary. Other columns are ignored.
    """
    block_size = settings.block_words
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            "doc_id",
            "source",
            _row_hash(settings.seed),
            word_count("text").alias("size"),
        )
    )
    quotas = checkpoint_to_parquet(_compute_source_quotas(doc_sizes, weight, settings))
    sources = broadcast_if_small(
        quotas.select(col("source").alias("name"), "source_no", "source_size", "target")
    )
    doc_offsets = checkpoint_to_parquet(
        _with_start_offsets(
            doc_sizes.join(sources, col("source").eqNullSafe(col("name"))).drop("name")
        )
    )

    non_empty_docs = doc_offsets.filter("size > 0")
    doc_blocks = with_columns(
        non_empty_docs,
        block=f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))",
    )
    overlaps = doc_blocks.join(
        checkpoint_to_parquet(_sample_blocks(quotas, settings)), ["source_no", "block"]
    ).selectExpr(
        *(
            "shard",
            "position",
            "doc_id",
            "row_hash",
            "source_no",
            "start",
            "size",
            "epoch",
        ),
        f"greatest(start, block * {block_size}) AS place",
        "place - start AS first_word",
        "least(start + size, block_end) - place AS n_words",
    )
    pieces = checkpoint_to_parquet(overlaps.filter("n_words > 0"))

    sampled_counts = pieces.groupBy("source_no", "start", "size").agg(
        F.sum("n_words").alias("taken")
    )
    documents = non_empty_docs.join(
        sampled_counts, ["source_no", "start", "size"], "left"
    )
    documents = documents.unionByName(
        doc_offsets.filter("size = 0"), allowMissingColumns=True
    ).fillna({"taken": 0})
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        pieces.drop("source_no", "start"),
        settings,
    )


def _merge_adjacent_pieces(pieces: DataFrame) -> DataFrame:
    """Merge a document's contiguous pieces within each epoch, keeping the first piece's shard and position."""
    doc_window = "PARTITION BY row_hash, place - first_word, epoch ORDER BY place"
    runs = with_columns(
        pieces,
        start="place - first_word",
        gap=f"place + n_words - sum(n_words) OVER ({doc_window})",
    )
    first_piece = F.min(struct("place", "first_word", "shard", "position")).alias(
        "first"
    )
    by_run = runs.groupBy(
        struct("doc_id", "row_hash").alias("identity"), "size", "start", "epoch", "gap"
    )
    merged = by_run.agg(first_piece, F.sum("n_words").alias("n_words"))
    return merged.select("identity", "size", "start", "first.*", "n_words")


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the sampled rows with the columns of ``docs``, grouped by shard and in shuffled order.

    A document appears once per epoch that samples it. For a partially sampled document, ``text`` is the sampled
    span and ``n_chars``, if present, is its length. This is the only step that shuffles text: once to join with
    the spans, whose number grows with the corpus, and once to repartition by shard.
    """
    spans = checkpoint_to_parquet(_merge_adjacent_pieces(plan.pieces))
    duplicate_keys = (
        spans.groupBy("identity")
        .agg((F.min("start") < F.max("start")).alias("repeats"))
        .filter("repeats")
    )
    rows = docs.select(
        struct("*").alias("row"),
        struct("doc_id", _row_hash(plan.settings.seed)).alias("identity"),
    )
    matched = deduplicate_keys(
        rows, checkpoint_to_parquet(duplicate_keys.select("identity"))
    ).join(spans.hint("shuffle_hash"), "identity")

    words = regexp_extract_all(
        "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    span_text = array_join(
        F.slice(words, col("first_word").cast("int") + 1, col("n_words").cast("int")),
        "",
    )
    sliced_row = col("row").withField("text", span_text)
    if "n_chars" in docs.columns:
        sliced_row = sliced_row.withField(
            "n_chars", length(span_text).cast(docs.schema["n_chars"].dataType)
        )
    row = (
        when(col("n_words") == col("size"), col("row"))
        .otherwise(sliced_row)
        .alias("row")
    )
    sampled = matched.select(row, col("shard").cast("int"), "position", "place")
    sharded = sampled.repartitionById(get_shuffle_partitions(docs), "shard")
    return sharded.sortWithinPartitions("shard", "position", "place").select("row.*")
