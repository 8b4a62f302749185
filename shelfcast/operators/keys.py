"""Skew-resistant deduplication and filtering by key, so that a hot key never overloads a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    struct,
)

BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 96

# Up to FEW_KEYS string keys are pushed down to the scan as at most MAX_RANGES ranges instead of one.
FEW_KEYS, MAX_RANGES = 2_000, 16

# Maximum number of salt buckets that one key's rows are spread across in the join.
SALTS = 4096


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each key's first row by ``order``, which must have no ties within a key.

    Partial aggregation drops duplicates before the shuffle, so each task emits one row per key.
    """
    value_columns = [name for name in df.columns if name not in (*key, *order)]
    first_rows = df.groupBy(*key).agg(
        F.min(struct(*order, *value_columns)).alias("first")
    )
    return first_rows.select(*key, "first.*").select(*df.columns)


def find_duplicates(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that ``deduplicate_by_key`` drops, each with the retained row in the ``kept`` struct.

    Scans ``df`` twice. The join is salted, and each retained row is replicated only for the salts
    its key uses, so the overhead for non-skewed keys is negligible.
    """
    value_columns = [name for name in df.columns if name not in (*key, *order)]
    salted = df.withColumn("salt", pmod(F.hash(*order), lit(SALTS)))
    first_rows = (
        salted.groupBy(*key)
        .agg(
            F.min(struct(*order, *value_columns)).alias("kept"),
            count("*").alias("copies"),
            collect_set("salt").alias("salts"),
        )
        .filter(col("copies") > 1)
        .select(*key, "kept", explode("salts").alias("salt"))
    )
    is_duplicate = struct(*order) != struct(*(f"kept.{name}" for name in order))
    return (
        salted.join(first_rows, [*key, "salt"])
        .filter(is_duplicate)
        .select(*df.columns, "kept")
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows of ``df`` that have no match in ``keys``, as far as possible without a shuffle.

    This keeps a small batch from scanning the full history. Key ranges are pushed down to the
    scan, and the keys themselves are broadcast if their estimated size is at most
    ``BROADCAST_LIMIT_BYTES``. Otherwise unmatched rows may remain, so callers must still join.
    """
    key_columns = keys.columns
    min_max_exprs = (
        f"array(string(min({name})), string(max({name})))" for name in key_columns
    )
    n_keys, size_bytes, *ranges = keys.selectExpr(
        "count(*)", _total_bytes_sql(keys), *min_max_exprs
    ).first()
    for field, bounds in zip(keys.schema, ranges, strict=True):
        df = df.filter(
            col(field.name).between(
                *(lit(bound).cast(field.dataType) for bound in bounds)
            )
        )
    if (
        keys.dtypes[0][1] == "string"
        and n_keys <= FEW_KEYS
        and ranges[0][0] != ranges[0][1]
    ):
        df = df.filter(
            _build_range_filter(
                key_columns[0], sorted({row[0] for row in keys.collect()} - {None})
            )
        )
    return (
        df
        if size_bytes > BROADCAST_LIMIT_BYTES
        else df.join(broadcast(keys), key_columns, "left_semi")
    )


def fits_broadcast(keys: DataFrame) -> bool:
    return keys.selectExpr(_total_bytes_sql(keys)).first()[0] <= BROADCAST_LIMIT_BYTES


def _total_bytes_sql(keys: DataFrame) -> str:
    return f"nvl(sum(octet_length(concat_ws('', {', '.join(keys.columns)})) + {_BYTES_PER_HASHED_ROW}), 0)"


def _build_range_filter(name: str, values: Sequence[str]) -> Column:
    """Cover sorted strings with range predicates split at the shortest common prefixes, e.g. around a late invoice."""
    gaps = sorted(
        range(1, len(values)), key=lambda i: len(commonprefix(values[i - 1 : i + 1]))
    )
    boundaries = [0, *sorted(gaps[: MAX_RANGES - 1]), len(values)]
    return reduce(
        or_,
        (
            col(name).between(values[start], values[end - 1])
            for start, end in pairwise(boundaries)
        ),
    )
