"""A Parquet table with atomic appends, overwrites and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.functions.sql_text import create_empty_df
from shelfcast.operators.constraints import conform_to_spec
from shelfcast.operators.keys import prefilter_by_keys
from shelfcast.schemas import TableSpec
from shelfcast.sources import filesystem
from shelfcast.sources.versions import Version, VersionedFolder

# Up to this size, a full table rewrite is cheaper than scanning for the affected files.
SMALL_TABLE_BYTES = 32 * 2**20


class RewritePlan(NamedTuple):
    """A copy-on-write plan: all rows from the files to rewrite, and the parts that remain unchanged."""

    rows: DataFrame
    other_parts: list[str]
    version: Version


def _get_max_id(df: DataFrame) -> int:
    return df.selectExpr("max(id)").first()[0] or 0


class Table(VersionedFolder):
    """A single-writer table. If a ``spec`` is given, written rows must conform to it.

    A write may record a ``position``, such as a streaming batch id or the last line id processed.
    It is committed atomically with the rows, so a restarted job knows where to resume.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec | None = None):
        super().__init__(spark, folder)
        self.spec = spec

    def read(self) -> DataFrame:
        manifest = self.published()
        return self._scan(manifest["parts"], StructType.fromJson(manifest["schema"]))

    def read_if_filled(self) -> DataFrame | None:
        """Read the table, or return ``None`` if it is new or cleared so that callers can skip work."""
        return self.read() if self.has_files() else None

    def position(self) -> int | None:
        return self.latest().note.get("position")

    def has_reached(self, position: int) -> bool:
        committed_position = self.position()
        return committed_position is not None and committed_position >= position

    def generation(self) -> int:
        """Return the number of times the table has been cleared."""
        return self.latest().note.get("generation", 0)

    def last_id(self) -> int:
        """Return the highest ``id`` so far, or 0. Writes record it, so only imported data requires a scan."""
        manifest = self.latest().note
        if manifest.get("parts") and manifest.get("last_id") is None:
            manifest["last_id"] = _get_max_id(self.read())
        return manifest.get("last_id") or 0

    def is_small(self) -> bool:
        sizes = (
            filesystem.get_size_in_bytes(self.spark, self.path_of(part))
            for part in self.published()["parts"]
        )
        return all(total <= SMALL_TABLE_BYTES for total in accumulate(sizes))

    def has_files(self) -> bool:
        return bool(self.latest().note.get("parts"))

    def create(self, schema: StructType | None = None) -> Table:
        """Create the table if it does not exist, or add any declared columns missing from its schema.

        Adding a column is a metadata-only change: it reads as null from Parquet files that lack it.
        """
        declared_schema = schema or self.spec.schema
        version = self.latest()
        if not version.note:
            self._publish(version, [], declared_schema, None)
            return self
        stored_schema = StructType.fromJson(version.note["schema"])
        missing_fields = [
            field for field in declared_schema if field.name not in stored_schema.names
        ]
        if required_columns := [
            field.name for field in missing_fields if not field.nullable
        ]:
            raise ValueError(
                f"Cannot add the not-null columns {required_columns} to {self.folder}"
            )
        if missing_fields:
            merged_schema = StructType(
                [
                    *declared_schema,
                    *(
                        field
                        for field in stored_schema
                        if field.name not in declared_schema.names
                    ),
                ]
            )
            self.publish({**version.note, "schema": merged_schema.jsonValue()}, version)
        return self

    def start_from(self, path: str, schema: StructType | None = None) -> Table:
        """Initialize an empty table from existing Parquet data without modifying the source.

        The data is referenced in place unless it is partitioned or needs type conversion.
        """
        if self.has_files():
            raise ValueError(f"{self.folder} already holds data")
        df = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            filesystem.escape_glob(path)
        )
        declared_types = (
            {field.name: field.dataType for field in self.spec.schema}
            if self.spec
            else {}
        )
        has_type_mismatch = any(
            declared_types.get(field.name, field.dataType) != field.dataType
            for field in df.schema
        )
        if has_type_mismatch or any(
            "=" in name for name in filesystem.list_visible_names(self.spark, path)
        ):
            self._publish(self.latest(), [], df.schema, None)
            self.replace(df)
        else:
            self._publish(
                self.latest(),
                [filesystem.qualify_path(self.spark, path)],
                df.schema,
                None,
            )
        return self

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        version = self.latest()
        updates = {
            "parts": [],
            "position": None,
            "last_id": None,
            "generation": self.generation() + 1,
        }
        self.publish(version.note | updates, version)

    def append(self, df: DataFrame, position: int | None = None) -> DataFrame:
        """Append ``df`` and return the written rows."""
        version = self.latest()
        return self._write(version, version.note.get("parts", []), df, position)

    def replace(self, df: DataFrame, position: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(self.latest(), [], df, position)

    def compact(self) -> None:
        """Rewrite the table into evenly sized files. Useful after many small appends."""
        self.replace(self.read().hint("rebalance"), self.position())

    def replace_where(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        position: int | None = None,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Delete the rows matching ``keys_df``, insert ``df`` and return all rows in the newly written files.

        ``carried`` names passthrough columns of ``df`` that are returned but not added to the table schema.
        """
        plan = self.touched_by(keys_df)
        retained_df = plan.rows.join(keys_df, keys_df.columns, "left_anti")
        merged_df = retained_df.unionByName(
            self._conformed(df, carried), allowMissingColumns=bool(carried)
        )
        return self.swap(plan, merged_df, position, carried)

    def touched_by(self, keys_df: DataFrame) -> RewritePlan:
        """Plan a rewrite of the files with rows matching ``keys_df``. Only file paths are collected to the driver."""
        version = self.latest()
        parts = version.note["parts"]
        schema = StructType.fromJson(version.note["schema"])
        stored_df = self._scan(parts, schema)
        if self.is_small():
            return RewritePlan(stored_df, [], version)

        candidates_df = prefilter_by_keys(
            stored_df.select(*keys_df.columns, "_metadata.file_path"), keys_df
        ).distinct()
        paths = (
            candidates_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file_path")
            .distinct()
            .collect()
        )
        affected_files = {
            unquote(path).removeprefix(f"{self.folder}/") for (path,) in paths
        }
        affected_folders = {file.rpartition("/")[0] for file in affected_files}
        expanded_parts = [
            entry
            for part in parts
            for entry in (self._children(part) if part in affected_folders else [part])
        ]
        if untracked_files := affected_files.difference(expanded_parts):
            raise RuntimeError(
                f"{min(untracked_files)} was read but is no file of {self.folder}"
            )
        unaffected_parts = [
            part for part in expanded_parts if part not in affected_files
        ]
        return RewritePlan(
            self._scan(sorted(affected_files), schema), unaffected_parts, version
        )

    def swap(
        self,
        plan: RewritePlan,
        df: DataFrame,
        position: int | None = None,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Replace ``plan.rows`` with ``df`` and return the written rows."""
        return self._write(plan.version, plan.other_parts, df, position, carried)

    def _conformed(self, df: DataFrame, carried: Sequence[str]) -> DataFrame:
        """Conform ``df`` to the spec. Undeclared table columns are preserved, and null if ``df`` lacks them."""
        if not self.spec:
            return df
        stored_schema = StructType.fromJson(
            self.latest().note.get("schema", {"fields": []})
        )
        undeclared_fields = [
            field
            for field in stored_schema.toNullable()
            if field.name not in self.spec.columns
        ]
        return conform_to_spec(
            df, self.spec, [*undeclared_fields, *(df.schema[name] for name in carried)]
        )

    def _write(
        self,
        version: Version,
        retained_parts: list[str],
        df: DataFrame,
        position: int | None,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        df = self._conformed(df, carried)
        if self.spec and self.spec.cluster_by:
            df = df.hint("rebalance", *self.spec.cluster_by)
        if self.spec and self.spec.sort_by:
            df = df.sortWithinPartitions(*self.spec.sort_by)
        part = self.new_part()
        df.write.parquet(self.path_of(part))
        written_df = self._scan([part], df.schema)
        last_id = None
        if self.spec and "id" in self.spec.columns:
            last_id = max(self.last_id(), _get_max_id(written_df))
        self._publish(
            version,
            [*retained_parts, part],
            df.drop(*carried).schema,
            position,
            last_id,
        )
        return written_df

    def _publish(
        self,
        version: Version,
        parts: list[str],
        schema: StructType,
        position: int | None,
        last_id: int | None = None,
    ) -> None:
        updates = {
            "schema": schema.jsonValue(),
            "parts": parts,
            "position": position,
            "last_id": last_id,
        }
        self.publish(version.note | updates, version)

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schema)
        paths = (filesystem.escape_glob(self.path_of(part)) for part in parts)
        return self.spark.read.schema(schema).parquet(*paths)
