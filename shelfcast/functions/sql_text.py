"""Helpers for building columns and DataFrames from SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def struct(**expressions: object) -> str:
    return (
        "struct("
        + ", ".join(
            f"{expression} AS {name}" for name, expression in expressions.items()
        )
        + ")"
    )


def array(elements: Iterable[object]) -> str:
    return "array(" + ", ".join(map(str, elements)) + ")"


def double(number: float | None) -> str:
    """Return a SQL double literal that round-trips without loss of precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_columns_no_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that each is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, once
    per reference. It does not do this for generator output.
    """
    return df.selectExpr("*", f"inline(array({struct(**expressions)}))")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def aggregate_into_rows(df: DataFrame, structs: Iterable[str], *keys: str) -> DataFrame:
    """Aggregate in one pass, emitting a row per struct. Without grouping keys, even empty input yields every row."""
    return (
        df.groupBy(*keys)
        .agg(*named_columns(results=array(structs)))
        .selectExpr(*keys, "inline(results)")
    )
