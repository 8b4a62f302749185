"""Apply and validate declared table constraints, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from shelfcast.functions.sql_text import aggregate_into_rows, with_columns, struct
from shelfcast.operators.keys import find_duplicates
from shelfcast.schemas import TableSpec

KEPT = "kept"


def conform_to_spec(
    df: DataFrame, spec: TableSpec, extra_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Select and cast the columns of ``spec`` and ``extra_fields``.

    Missing columns get their default value. A null in a non-nullable column raises an error.
    """
    existing_columns = set(df.columns)

    def build_column_expr(column: StructField) -> str:
        expr = (
            f"`{column.name}`"
            if column.name in existing_columns
            else spec.defaults.get(column.name, "NULL")
        )
        expr = f"CAST({expr} AS {column.dataType.simpleString()})"
        if not column.nullable:
            expr = f"coalesce({expr}, raise_error('{spec.name}.{column.name} must not be null'))"
        return f"{expr} AS `{column.name}`"

    return df.selectExpr(*map(build_column_expr, [*spec.schema, *extra_fields]))


def with_constraint_outcome(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each row's constraint ``outcome`` and the ``kept_row_no`` for its key. Requires a unique ``row_no``.

    Rows with a null in a required column are marked ``missing_value`` and excluded from deduplication. Of the rest,
    the first row per key is ``kept`` and the others are ``repeated_key``. Ignores ``id`` and scans ``df`` three times.
    """
    (key,) = (key for key in spec.unique if key != ("id",))
    required_columns = (
        column.name
        for column in spec.schema
        if not column.nullable and column.name != "id"
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    duplicates = find_duplicates(
        df.filter(is_complete).select(*key, "row_no"), key, ["row_no"]
    )
    joined = df.join(
        duplicates.selectExpr("row_no", "kept.row_no AS first_row_no"), "row_no", "left"
    )
    return with_columns(
        joined,
        outcome=f"IF({is_complete}, IF(first_row_no IS NULL, '{KEPT}', 'repeated_key'), 'missing_value')",
        kept_row_no=f"IF({is_complete}, nvl(first_row_no, row_no), NULL)",
    ).drop("first_row_no")


def count_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per not-null or unique constraint in ``spec``, with the number of rows that violate it."""

    def build_result_struct(rule: str, violations: str) -> str:
        return struct(
            table_name=f"'{spec.name}'", rule_name=f"'{rule}'", violations=violations
        )

    required_columns = (column.name for column in spec.schema if not column.nullable)
    null_checks = (
        build_result_struct(f"not_null({name})", f"count_if({name} IS NULL)")
        for name in required_columns
    )
    results = [aggregate_into_rows(df, null_checks)]
    for key in spec.unique:
        key_counts = df.dropna(subset=key).groupBy(*key).count()
        results.append(
            aggregate_into_rows(
                key_counts,
                [
                    build_result_struct(
                        f"unique({', '.join(key)})", "nvl(sum(count - 1), 0)"
                    )
                ],
            )
        )
    return reduce(DataFrame.union, results)
