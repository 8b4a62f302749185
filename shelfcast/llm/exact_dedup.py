"""Incremental exact deduplication of documents, within each batch and against immutable snapshots.

Texts are duplicates if they are identical after collapsing whitespace. A 64-bit digest identifies candidates,
and only their texts are fetched and compared, so a hash collision cannot merge two different texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, xxhash64

from shelfcast.llm.fuse_filter import FuseFilter
from shelfcast.llm.tables import (
    select_id_and_text,
    broadcast_if_small,
    get_shuffle_partitions,
    checkpoint_to_parquet,
    deduplicate_keys,
)
from shelfcast.llm.words import collapse_whitespace
from shelfcast.session import create_scratch_folder
from shelfcast.sources.filesystem import escape_glob

KEYS_PER_FILTER = 1_000_000

# The document key includes a hash of the raw text to distinguish different texts that share an id.
_DOCUMENT = ["doc_id", "variant"]
_TEXT = ["digest", "normal_text"]
_ENTRIES = "digest long, doc_id long, variant long"
_FILTERS = "bucket long, n_buckets long, seed long, segment_length long, cells binary"


def digest_of(normalized_text: Column) -> Column:
    return xxhash64(normalized_text)


def _raw_text_hash() -> Column:
    return xxhash64("text").alias("variant")


def _with_normalized_text(keys_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Add ``normal_text`` to the materialized ``keys_df``. If small, it is broadcast to avoid shuffling ``docs_df``."""
    texts_df = select_id_and_text(docs_df).select("doc_id", _raw_text_hash(), "text")
    return (
        texts_df.join(broadcast_if_small(keys_df), _DOCUMENT)
        .withColumn("normal_text", collapse_whitespace("text"))
        .drop("text")
    )


def _build_filter(entries: pa.Table) -> pa.Table:
    bucket_info = entries.select(["bucket", "n_buckets"]).slice(0, 1).to_pylist()[0]
    return pa.Table.from_pylist(
        [bucket_info | FuseFilter.build(entries["digest"].to_numpy())._asdict()]
    )


def _apply_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    digests = digests.select(["digest"])
    if not len(filters):
        return digests.slice(0, 0)
    fuse_filter = FuseFilter(**filters.select(FuseFilter._fields).to_pylist()[0])
    return digests.filter(
        pa.array(fuse_filter.may_contain(digests["digest"].to_numpy()))
    )


@dataclass(frozen=True)
class Snapshot:
    """Index of the documents retained from one batch. Their texts remain in ``docs`` and are not copied.

    ``folder`` stores the bucketed, sorted digests and one binary fuse filter per bucket.
    """

    docs: DataFrame
    folder: str

    @classmethod
    def seal(
        cls,
        docs_df: DataFrame,
        keepers_df: DataFrame,
        folder: str,
        keys_per_filter: int = KEYS_PER_FILTER,
    ) -> Snapshot:
        """Index the retained documents in a new folder. ``keepers_df`` is the ``find_keepers`` result for ``docs_df``."""
        retained_df = keepers_df.filter("is_keeper").select("digest", *_DOCUMENT)
        n_buckets = max(1, math.ceil(retained_df.count() / keys_per_filter))
        bucketed_df = retained_df.selectExpr(
            "*", f"pmod(digest, {n_buckets}L) AS bucket", f"{n_buckets}L AS n_buckets"
        )
        bucketed_df.repartitionByRange("bucket", "digest").sortWithinPartitions(
            "bucket", "digest"
        ).write.parquet(f"{folder}/entries")
        bucketed_df.groupBy("bucket").applyInArrow(
            _build_filter, _FILTERS
        ).write.parquet(f"{folder}/filters")
        return cls(docs_df, folder)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.docs.sparkSession.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{name}")
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Prefilter the distinct ``digests`` to those that the fuse filters may contain.

        If the snapshot has few filters, they are replicated so that a large batch is still spread across all tasks.
        """
        filters_df = self._read("filters", _FILTERS)
        n_buckets = filters_df.agg(F.max("n_buckets")).first()[0] or 1
        n_slices = math.ceil(get_shuffle_partitions(digests) / n_buckets)
        bucket_expr = f"pmod(digest, {n_buckets}L) AS bucket"
        slice_expr = f"int(pmod(xxhash64(digest), {n_slices})) AS slice"
        replicated_df = filters_df.selectExpr(
            "*", f"explode(sequence(0, {n_slices - 1})) AS slice"
        )
        grouped = digests.selectExpr("digest", bucket_expr, slice_expr).groupBy(
            "bucket", "slice"
        )
        return grouped.cogroup(replicated_df.groupBy("bucket", "slice")).applyInArrow(
            _apply_filter, "digest long"
        )

    def entries_for(self, digests: DataFrame) -> DataFrame:
        """Return the index entries that match the distinct ``digests``."""
        return checkpoint_to_parquet(
            self._read("entries", _ENTRIES).join(
                broadcast_if_small(checkpoint_to_parquet(self.screen(digests))),
                "digest",
            )
        )


def _compute_digests(batch: DataFrame) -> DataFrame:
    normalized_df = select_id_and_text(batch).select(
        "doc_id", _raw_text_hash(), collapse_whitespace("text").alias("normal_text")
    )
    digest_cols = digest_of(col("normal_text")).alias("digest"), sha2(
        "normal_text", 256
    ).alias("text_sha256")
    return normalized_df.groupBy(*_DOCUMENT, *digest_cols).agg(
        count("*").alias("n_rows")
    )


def _keeper_sort_key(is_new: bool) -> Column:
    return struct(lit(is_new).alias("is_new"), *_DOCUMENT)


def _select_first_per_text(docs_df: DataFrame, is_new: bool) -> DataFrame:
    """Select the first document per text, using an aggregate so that duplicates are combined before the shuffle."""
    return docs_df.groupBy(*_TEXT).agg(F.min(_keeper_sort_key(is_new)).alias("owner"))


def find_keepers(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return ``keep_id``, ``is_keeper``, ``text_sha256`` and ``n_rows`` for each document in ``batch``.

    If a text exists in a snapshot, that snapshot's document is kept; otherwise the smallest id in the batch is.
    Rows with the same id and text count as one document. Rows with a null id are ignored.
    """
    hashed_df = checkpoint_to_parquet(
        _compute_digests(batch.filter(col("doc_id").isNotNull()))
    )
    digests_df = checkpoint_to_parquet(
        hashed_df.groupBy("digest").agg((count("*") > 1).alias("repeats"))
    )
    snapshot_matches = [
        (snapshot.entries_for(digests_df), snapshot.docs) for snapshot in snapshots
    ]

    duplicate_digests_df = digests_df.filter("repeats").select("digest")
    candidate_digests_df = reduce(
        DataFrame.union,
        (entries_df.select("digest") for entries_df, _ in snapshot_matches),
        duplicate_digests_df,
    )
    candidates_df = checkpoint_to_parquet(
        _with_normalized_text(
            checkpoint_to_parquet(
                hashed_df.join(
                    broadcast_if_small(candidate_digests_df), "digest", "left_semi"
                )
            ),
            batch,
        )
    )

    # Deduplicate within the batch first so each text is compared with the snapshots once. Snapshots take precedence.
    canonical_df = _select_first_per_text(candidates_df, is_new=True)
    if snapshot_matches:
        snapshot_dfs = (
            _select_first_per_text(
                _with_normalized_text(entries_df, docs_df), is_new=False
            )
            for entries_df, docs_df in snapshot_matches
        )
        canonical_df = (
            reduce(DataFrame.union, snapshot_dfs, canonical_df)
            .groupBy(*_TEXT)
            .agg(F.min("owner").alias("owner"))
        )

    is_canonical = col("owner") == _keeper_sort_key(is_new=True)
    duplicates_df = candidates_df.join(
        checkpoint_to_parquet(canonical_df), _TEXT
    ).filter(~is_canonical)
    duplicates_df = checkpoint_to_parquet(
        duplicates_df.select(
            *_DOCUMENT, col("owner.doc_id").alias("keep_id")
        ).distinct()
    )
    return hashed_df.join(
        broadcast_if_small(duplicates_df), _DOCUMENT, "left"
    ).withColumns(
        {"is_keeper": col("keep_id").isNull(), "keep_id": coalesce("keep_id", "doc_id")}
    )


def _find_keepers_incrementally(docs_df: DataFrame, n_batches: int) -> DataFrame:
    """Process the corpus in ascending id ranges, deduplicating each against the snapshots of earlier ranges."""
    min_id, max_id = docs_df.selectExpr(
        "nvl(min(doc_id), 0)", "nvl(max(doc_id), 0)"
    ).first()
    boundaries = sorted(
        {min_id + (max_id + 1 - min_id) * i // n_batches for i in range(n_batches + 1)}
    )
    batches = [
        docs_df.filter(col("doc_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
    results, snapshots = [], []
    for batch in batches:
        results.append(checkpoint_to_parquet(find_keepers(batch, snapshots)))
        if batch is not batches[-1]:
            snapshots.append(
                Snapshot.seal(
                    batch, results[-1], create_scratch_folder(docs_df.sparkSession)
                )
            )
    return reduce(DataFrame.union, results)


def deduplicate(docs_df: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row in the corpus.

    Each duplicate group keeps its smallest id, and null text is treated as empty. More batches mean smaller jobs
    with the same result. Identical rows all count towards ``group_size``, but at most one is kept. Rows with a null
    id are always kept, each as a group of one with a null ``keep_id``. Other columns are ignored.
    """
    keepers_df = _find_keepers_incrementally(docs_df, n_batches)
    group_sizes_df = (
        keepers_df.groupBy("keep_id", "text_sha256")
        .agg(F.sum("n_rows").alias("group_size"))
        .filter("group_size > 1")
    )
    with_sizes_df = keepers_df.join(
        broadcast_if_small(checkpoint_to_parquet(group_sizes_df)),
        ["keep_id", "text_sha256"],
        "left",
    )
    flagged_df = with_sizes_df.selectExpr(
        "*", "explode(sequence(1L, n_rows)) AS copy_no"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "nvl(group_size, 1L) AS group_size",
        "is_keeper AND copy_no = 1 AS kept",
        "text_sha256",
    )
    null_id_df = select_id_and_text(docs_df).filter(col("doc_id").isNull())
    return flagged_df.union(
        null_id_df.select(
            "doc_id",
            "doc_id",
            lit(1),
            lit(True),
            sha2(collapse_whitespace("text"), 256),
        )
    )


def drop_exact_duplicates(docs_df: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return the rows that ``deduplicate`` keeps, with all their original columns."""
    keepers_df = _find_keepers_incrementally(docs_df, n_batches)
    keyed_df = docs_df.select(struct("*").alias("row"), "doc_id", _raw_text_hash())
    retained_df = keyed_df.join(
        broadcast_if_small(keepers_df.filter("NOT is_keeper").select(*_DOCUMENT)),
        _DOCUMENT,
        "left_anti",
    )
    return deduplicate_keys(
        retained_df, keepers_df.filter("is_keeper AND n_rows > 1").select(*_DOCUMENT)
    ).select("row.*")
