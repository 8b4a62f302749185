"""Atomic, versioned commits that never overwrite existing data.

Spark's overwrite mode deletes the old data before writing the new data, so a failed job loses
both. Instead, a job writes to a new folder and then commits a small JSON manifest describing the
current version. Readers see either the old version or the new one, never a partial result.
"""

from __future__ import annotations

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from shelfcast.sources import filesystem


class Version(NamedTuple):
    """A version number and its manifest (``note``). Version 0 with an empty manifest means no commits yet."""

    number: int
    note: dict[str, Any]


class VersionedFolder:
    """A folder that stores the output of every write under ``data`` and numbered manifests under ``versions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, str(folder))
        self._seen = Version(0, {})

    def latest(self) -> Version:
        """Return the latest version. The folder is listed once; later calls only probe for the next version numbers."""
        version_number = self._seen.number
        if version_number == 0:
            file_names = filesystem.list_visible_names(
                self.spark, f"{self.folder}/versions"
            )
            version_number = (
                int(file_names[-1].removesuffix(".json")) if file_names else 0
            )
        while filesystem.exists(self.spark, self._note_path(version_number + 1)):
            version_number += 1
        if version_number > self._seen.number:
            self._seen = Version(
                version_number,
                json.loads(
                    filesystem.read_text(self.spark, self._note_path(version_number))
                ),
            )
        return self._seen

    def published(self) -> dict[str, Any]:
        """Return the current manifest, or raise ``FileNotFoundError`` if nothing has been committed."""
        manifest = self.latest().note
        if not manifest:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return manifest

    def publish(self, manifest: dict[str, Any], base_version: Version) -> None:
        """Commit ``manifest`` as the next version. Fails if another writer has committed since ``base_version``."""
        filesystem.create_text_file_atomically(
            self.spark, self._note_path(base_version.number + 1), json.dumps(manifest)
        )

    def new_part(self) -> str:
        """Return a unique data folder path. Paths are relative so that the root folder can be moved."""
        return f"data/{uuid.uuid4().hex}"

    def path_of(self, part: str) -> str:
        """Return the full path of a part. A part with a URI scheme refers to external data."""
        return part if ":/" in part else f"{self.folder}/{part}"

    def superseded(self) -> list[str]:
        """Return data paths not referenced by the current version. Delete them only while no job is running."""
        current_parts = set(self.latest().note.get("parts", []))
        partially_referenced_folders = {
            part.rpartition("/")[0] for part in current_parts
        }
        candidates = []
        for part in self._children("data"):
            candidates += (
                self._children(part) if part in partially_referenced_folders else [part]
            )
        return [self.path_of(part) for part in candidates if part not in current_parts]

    def _note_path(self, version_number: int) -> str:
        return f"{self.folder}/versions/{version_number:010d}.json"

    def _children(self, part: str) -> list[str]:
        return [
            f"{part}/{name}"
            for name in filesystem.list_visible_names(self.spark, self.path_of(part))
        ]
