"""Exact Jaccard similarity self-join of documents over their word shingle sets.

1. Group documents with identical sets into equivalence classes, each represented by its smallest id.
2. Count shingle frequencies over the representatives. A shingle unique to one set cannot be in an intersection,
   so it is pruned, as is any set with too many unique shingles. This removes most of a corpus.
3. Compute prefix signatures for the rest. Verify pairs that share one and pass the size and positional filters.

Shingles are compared by 64-bit fingerprint. For two texts of a thousand words, the probability of a hash
collision between them is less than 1 in 10**13.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    list_offsets,
    to_list_array,
    parent_indices,
    pair_hash,
    run_offsets,
    run_start_mask,
    to_struct_array,
)
from shelfcast.llm.batches import map_batches
from shelfcast.llm.components import connected_components
from shelfcast.llm.postings import (
    DEFAULT_SIZING,
    PartitionSizing,
    build_bucketed_postings,
)
from shelfcast.llm.prefixes import CLASS_LIMITS, prefix_signatures
from shelfcast.llm.tables import (
    select_id_and_text,
    broadcast_if_small,
    checkpoint_to_parquet,
)
from shelfcast.llm.words import word_windows

# Shingles found in at least this many texts of a batch are counted separately, and the most frequent are salted.
_BATCH_FREQUENCY = 4
MAX_SALTED_SHINGLES = 100_000
SETS_PER_SLICE = 1_000

_PROFILES = """doc_id long, variant long, n_shingles long, set_digest binary,
    frequent array<struct<shingle: long, n_texts: long>>"""
_SETS = "doc_id long, size long, shingles array<long>, signatures array<struct<signature: long, largest_partner: long>>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = CLASS_LIMITS
    sizing: PartitionSizing = DEFAULT_SIZING

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


DEFAULT_SIMILARITY = SimilaritySettings()


class SimilarPairs(NamedTuple):
    """``members`` has ``doc_id``, ``n_shingles`` and ``class_id``; ``links`` has every matching pair of class ids."""

    members: DataFrame
    links: DataFrame


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with offsets."""
    rows, _, shingles = word_windows(pc.ascii_lower(texts), width, keep_short=True)
    for start, end in pairwise(run_offsets(rows).tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(rows, shingles)
    return shingles[is_first], lengths_to_offsets(
        np.bincount(rows[is_first], minlength=len(texts))
    )


def _count_frequent_values(
    values: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    offsets = run_offsets(values)
    is_frequent = np.diff(offsets) >= min_count
    return values[offsets[:-1][is_frequent]], np.diff(offsets)[is_frequent]


def _profile_batch(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Compute each text's set size and digest. The first row also holds the batch's frequent shingle counts."""
    shingles, offsets = _build_shingle_sets(docs["text"], width)
    digests = [
        xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    distinct_mask = np.zeros(len(docs), bool)
    distinct_mask[
        list({digest: row for row, digest in enumerate(digests)}.values())
    ] = True
    frequent, n_texts = _count_frequent_values(
        shingles[distinct_mask[parent_indices(offsets)]], _BATCH_FREQUENCY
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "variant": docs["variant"],
            "n_shingles": np.diff(offsets),
            "set_digest": digests,
            "frequent": to_list_array(
                to_struct_array(shingle=frequent, n_texts=n_texts),
                np.append(0, [len(frequent)] * len(docs)),
            ),
        }
    )


def _build_postings(docs: pa.RecordBatch, width: int) -> np.ndarray:
    shingles, offsets = _build_shingle_sets(docs["text"], width)
    return np.stack([shingles, docs["doc_id"].to_numpy()[parent_indices(offsets)]])


def _route_by_shingle(postings: np.ndarray, salted: np.ndarray) -> np.ndarray:
    shingles, doc_ids = postings
    partition_keys = shingles.view(np.uint64).copy()
    is_salted = pc.is_in(pa.array(shingles), pa.array(salted)).to_numpy(False)
    partition_keys[is_salted] = pair_hash(shingles[is_salted], doc_ids[is_salted])
    return partition_keys


def _find_shared_shingles(
    texts: DataFrame, salted: DataFrame, n_shingles: int, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``shared`` shingles and their frequencies per ``doc_id``. Salted shingles use precomputed counts."""
    postings_fn = partial(_build_postings, width=similarity.width)
    route_fn = partial(_route_by_shingle, salted=salted.toArrow()["shingle"].to_numpy())
    postings = build_bucketed_postings(
        texts,
        postings_fn,
        ("shingle", "doc_id"),
        n_shingles,
        similarity.sizing,
        route_fn,
    )
    frequency_expr = (
        "coalesce(n_texts, count(*) OVER (PARTITION BY shingle, bucket)) AS frequency"
    )
    with_frequency = postings.join(broadcast(salted), "shingle", "left").selectExpr(
        "doc_id", "shingle", frequency_expr
    )
    # A bucket has few shingles per document, so map-side aggregation would only increase the shuffle size.
    by_document = (
        with_frequency.filter("frequency > 1").repartition("doc_id").groupBy("doc_id")
    )
    return by_document.agg(collect_list(struct("shingle", "frequency")).alias("shared"))


def _compute_signatures(
    docs: pa.RecordBatch, similarity: SimilaritySettings
) -> pa.RecordBatch:
    postings = np.stack(
        [field.to_numpy() for field in docs["shared"].flatten().flatten()]
    )
    sets, signatures, ratio = [], [], similarity.ratio
    for size, (start, end) in zip(
        docs["size"].to_pylist(), pairwise(list_offsets(docs["shared"])), strict=True
    ):
        shingles, frequencies = postings[:, start:end]
        order = np.lexsort([shingles, frequencies])
        order = order[run_start_mask(shingles[order])]
        sets.append(shingles[order])
        sorted_postings = shingles[order].tolist(), frequencies[order].tolist()
        signatures.append(
            list(
                prefix_signatures(
                    *sorted_postings, size, ratio, similarity.class_limits
                ).items()
            )
        )
    signature_type = pa.struct(
        [("signature", pa.int64()), ("largest_partner", pa.int64())]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "size": docs["size"],
            "shingles": pa.array(sets, pa.list_(pa.int64())),
            "signatures": pa.array(signatures, pa.list_(signature_type)),
        }
    )


def _build_classes_and_sets(
    docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class, and the shared shingles and signatures of classes that may have a match."""
    texts = select_id_and_text(docs).withColumn("variant", xxhash64("text"))
    profiles = checkpoint_to_parquet(
        map_batches(texts, partial(_profile_batch, width=similarity.width), _PROFILES)
    )
    profiles_with_id = profiles.filter(col("doc_id").isNotNull())

    largest_sets = profiles_with_id.groupBy("doc_id").agg(
        F.max(struct("n_shingles", "set_digest")).alias("set")
    )
    largest_sets = checkpoint_to_parquet(largest_sets.select("doc_id", "set.*"))
    by_set = largest_sets.filter("n_shingles > 0").groupBy("set_digest")
    classes = by_set.agg(
        F.min("doc_id").alias("class_id"), count("*").alias("n_members")
    ).filter("n_members > 1")
    classes = broadcast_if_small(checkpoint_to_parquet(classes.drop("n_members")))
    with_class = largest_sets.join(classes, "set_digest", "left")
    members = checkpoint_to_parquet(
        with_class.withColumn("class_id", coalesce("class_id", "doc_id"))
    )
    representatives = members.filter("class_id = doc_id")
    excluded_variants = checkpoint_to_parquet(
        profiles_with_id.join(
            representatives, ["doc_id", "set_digest"], "left_anti"
        ).select("doc_id", "variant")
    )

    shingle_counts = (
        profiles.selectExpr("inline(frequent)")
        .groupBy("shingle")
        .agg(F.sum("n_texts").alias("n_texts"))
    )
    shared_shingles = _find_shared_shingles(
        texts.filter(col("doc_id").isNotNull()).join(
            broadcast_if_small(excluded_variants), ["doc_id", "variant"], "left_anti"
        ),
        checkpoint_to_parquet(
            shingle_counts.orderBy(desc("n_texts"), "shingle").limit(
                MAX_SALTED_SHINGLES
            )
        ),
        representatives.agg(F.sum("n_shingles")).first()[0] or 0,
        similarity,
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    with_size = shared_shingles.join(
        representatives.selectExpr("doc_id", "n_shingles AS size").hint("shuffle_hash"),
        "doc_id",
    )
    candidate_docs = with_size.filter(
        f"{denominator}L * size(shared) >= {numerator} * size"
    )
    sets = map_batches(
        candidate_docs, partial(_compute_signatures, similarity=similarity), _SETS
    )
    null_id_rows = profiles.filter(col("doc_id").isNull()).select(
        "doc_id", "n_shingles", "doc_id"
    )
    return members.select("doc_id", "n_shingles", "class_id").union(
        null_id_rows
    ), checkpoint_to_parquet(sets)


def _passes_size_filter(left: str, right: str) -> Column:
    return expr(
        f"{left}.size <= {right}.largest_partner AND {right}.size <= {left}.largest_partner"
    )


def _build_signature_index(sets: DataFrame) -> DataFrame:
    """Build an inverted index of the signatures that may yield a match, with the signature's ``pivot`` on each entry.

    The pivot is the set with the most slack in its size bound, which makes it the most likely to match the rest.
    """
    entry_expr = "struct(size - largest_partner AS tightness, doc_id, size, largest_partner) AS entry"
    entries = sets.selectExpr("doc_id", "size", "inline(signatures)").selectExpr(
        "signature", entry_expr
    )
    signature_stats = entries.groupBy("signature").agg(
        F.min("entry").alias("pivot"),
        F.min("entry.size").alias("smallest"),
        count("*").alias("n_sets"),
    )
    shared_entries = entries.join(
        checkpoint_to_parquet(signature_stats.filter("n_sets > 1")), "signature"
    )
    return checkpoint_to_parquet(
        shared_entries.filter("entry.largest_partner >= smallest").select(
            "signature", "entry", "pivot"
        )
    )


def _verify(
    candidates: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return candidate pairs that meet the threshold as ``doc_id``, ``other_id`` (the larger id) and ``jaccard``."""
    id_cols = candidates.columns
    pairs = checkpoint_to_parquet(
        candidates.select(
            least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other_id")
        ).distinct()
    )
    other_sets = sets.selectExpr(
        "doc_id AS other_id", "size AS other_size", "shingles AS other_shingles"
    )
    other_sets = checkpoint_to_parquet(
        other_sets.join(
            broadcast_if_small(pairs.select("other_id")), "other_id", "left_semi"
        )
    )
    set_pairs = (
        sets.drop("signatures")
        .join(broadcast_if_small(pairs), "doc_id")
        .join(other_sets, "other_id")
    )
    overlap_expr = "explode(array(bigint(size(array_intersect(shingles, other_shingles))))) AS common"
    overlaps = set_pairs.selectExpr(
        "doc_id", "other_id", "size + other_size AS total", overlap_expr
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    matches = overlaps.filter(
        f"{denominator} * common >= {numerator} * (total - common)"
    )
    return matches.selectExpr(
        "doc_id", "other_id", "common / (total - common) AS jaccard"
    )


def _pairs_across_parts(entries: DataFrame) -> DataFrame:
    """Generate candidate pairs from ``entries`` that share a signature but have different ``part`` values.

    Entries in a signature's largest part are never paired with each other. Skewed signatures are split into
    slices, and only the entries outside the largest part are replicated to each slice.
    """
    part_counts = entries.groupBy("signature", "part").agg(count("*").alias("n_sets"))
    signature_stats = part_counts.groupBy("signature").agg(
        F.max(struct("n_sets", "part"))["part"].alias("largest"),
        ceil(F.sum("n_sets") / SETS_PER_SLICE).alias("n_slices"),
        count("*").alias("n_parts"),
    )
    entries = checkpoint_to_parquet(
        entries.join(
            broadcast_if_small(
                checkpoint_to_parquet(signature_stats.filter("n_parts > 1"))
            ),
            "signature",
        )
    )
    replicated = entries.filter("part != largest").selectExpr(
        "signature",
        "entry AS other",
        "part AS other_part",
        "explode(sequence(0L, n_slices - 1)) AS slice",
    )
    sliced = entries.selectExpr("*", "pmod(xxhash64(entry.doc_id), n_slices) AS slice")
    pairs = sliced.join(replicated, ["signature", "slice"])
    is_canonical_order = expr("part = largest OR part < other_part")
    return pairs.filter(
        is_canonical_order & _passes_size_filter("entry", "other")
    ).selectExpr("entry.doc_id", "other.doc_id AS other_id")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> SimilarPairs:
    """Run the full self-join and return every matching pair. Rows are handled as in ``find_similar_groups``."""
    members, sets = _build_classes_and_sets(docs, similarity)
    entries = _build_signature_index(sets).selectExpr(
        "signature", "entry", "entry.doc_id AS part"
    )
    return SimilarPairs(
        members, _verify(_pairs_across_parts(entries), sets, similarity)
    )


def find_similar_groups(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Each set is first verified against its pivots only, which connects a large cluster of near-duplicates in linear
    time. All candidate pairs that still span different components are then verified, so no connection is missed.

    Matching ignores ASCII case and the threshold is inclusive. A text shorter than the shingle width forms a single
    shingle; a null or empty text has no shingles and never matches. Rows that share an id count as one document with
    the largest of their sets. Rows with a null id are not matched and get a null component. Other columns are ignored.
    """
    members, sets = _build_classes_and_sets(docs, similarity)
    index = _build_signature_index(sets)
    pivot_candidates = index.filter(
        _passes_size_filter("entry", "pivot") & expr("entry.doc_id != pivot.doc_id")
    )
    pivot_edges = _verify(
        pivot_candidates.selectExpr("entry.doc_id", "pivot.doc_id AS other_id"),
        sets,
        similarity,
    )
    pivot_components = connected_components(pivot_edges.select("doc_id", "other_id"))

    entries = index.join(
        broadcast_if_small(pivot_components), col("entry.doc_id") == col("node"), "left"
    )
    entries = entries.selectExpr(
        "signature", "entry", "coalesce(root, entry.doc_id) AS part"
    )
    cross_component_edges = _verify(_pairs_across_parts(entries), sets, similarity)
    components = connected_components(
        pivot_components.union(cross_component_edges.select("doc_id", "other_id"))
    )

    with_component = members.join(
        broadcast_if_small(components), col("class_id") == col("node"), "left"
    )
    return with_component.select(
        "doc_id", "n_shingles", coalesce("root", "class_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep rows with a null id or the smallest id in their ``find_similar_groups`` group, preserving all columns."""
    duplicate_ids = checkpoint_to_parquet(
        find_similar_groups(docs, similarity)
        .filter("component_id != doc_id")
        .select("doc_id")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    return rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        "row.*"
    )
