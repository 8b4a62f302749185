"""Global ranks, running totals and exact quantiles without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    stddev_samp,
)

from shelfcast.functions.sql_text import double, named_columns
from shelfcast.session import materialize

SortOrder = Sequence[Column | str]


def rank_top_n(df: DataFrame, order: SortOrder, n: int, rank_column: str) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked from 1. The limit is applied before the window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order)))
    )


def with_increasing_ids(df: DataFrame, order: SortOrder, after: int) -> DataFrame:
    """Add a unique ``id`` that increases from ``after + 1``, with gaps, by ``order``, which must have no ties."""
    return df.orderBy(*order).withColumn(
        "id", monotonically_increasing_id() + (after + 1)
    )


def with_running_total(
    df: DataFrame, order: SortOrder, value: Column, output_column: str
) -> DataFrame:
    """Add the inclusive running total of ``value`` by ``order``, which must have no ties.

    Rows are range-partitioned and summed in parallel. Range boundaries are sampled, so the result is materialized
    to give both consumers the same partitioning. The offsets table has one row per shuffle partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(F.sum(value).alias("_subtotal"))
    offset = F.sum("_subtotal").over(Window.orderBy("_range")) - col("_subtotal")
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            broadcast(subtotals.select("_range", offset.alias("_offset"))), "_range"
        )
        .withColumn(
            output_column, col("_offset") + F.sum(value).over(cumulative_window)
        )
        .drop("_range", "_offset")
    )


def with_row_number(df: DataFrame, order: SortOrder, output_column: str) -> DataFrame:
    """Number all rows consecutively from 1 by ``order``, which must have no ties."""
    return with_running_total(df, order, lit(1), output_column)


def describe(df: DataFrame, column: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Return one row with ``n``, ``mean``, sample ``std``, ``min``, the named ``quantiles`` and ``max``.

    Quantiles are exact and linearly interpolated. Spark's ``percentile`` would collect every distinct
    value in one task, so this computes cumulative counts and selects the quantiles with a plain aggregate.
    """
    value_counts = df.filter(f"{column} IS NOT NULL").groupBy(column).count()
    cumulative_counts = with_running_total(
        value_counts, [column], col("count"), "rows_so_far"
    )
    n, mean, std = df.agg(count(column), avg(column), stddev_samp(column)).first()

    def value_at_sql(index: float) -> str:
        return f"min({column}) FILTER (WHERE rows_so_far > {min(int(index), n - 1)})"

    def quantile_sql(q: float) -> str:
        index, fraction = divmod(q * (n - 1), 1)
        return f"{value_at_sql(index)} + ({value_at_sql(index + 1)} - {value_at_sql(index)}) * {double(fraction)}"

    return cumulative_counts.agg(
        *named_columns(
            n=f"bigint({n})", mean=double(mean), std=double(std), min=f"min({column})"
        ),
        *named_columns(
            **{name: quantile_sql(q) for name, q in quantiles.items()},
            max=f"max({column})",
        ),
    )
