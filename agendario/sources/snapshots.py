"""Versioned table snapshots with atomic commits, so readers never see a partial write.

Each version is a new directory of Parquet tables, visible only once its ``_COMMITTED`` marker
exists, so a failed job leaves the previous version current. Nothing is overwritten. A
long-running writer deletes its own expired versions, but never those of earlier runs.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from agendario.sources import files

# Number of its own versions a writer retains, since readers may still be using them.
KEPT_VERSIONS = 20

_VERSION_DIR_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]+")
_MANIFEST_FILE = "_contents.json"
_COMMIT_MARKER = "_COMMITTED"


@dataclass
class Snapshot:
    """A single version: a set of tables and metadata (``notes``) committed atomically."""

    spark: SparkSession
    path: str
    number: int
    schemas: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the path of a table in this snapshot."""
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from this snapshot."""
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(self.location(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to this uncommitted snapshot and read it back."""
        df.write.parquet(self.location(name))
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def commit(self, **notes: Any) -> None:
        """Write the manifest and commit marker, making this snapshot the current version."""
        self.notes = notes
        manifest = json.dumps({"schemas": self.schemas, "notes": notes})
        files.create_text_file(self.spark, f"{self.path}/{_MANIFEST_FILE}", manifest)
        files.create_text_file(self.spark, f"{self.path}/{_COMMIT_MARKER}", "")


@dataclass(frozen=True)
class SnapshotStore:
    """Manages the snapshots under a directory. Supports one writer at a time."""

    spark: SparkSession
    path: str
    _own_drafts: list[Snapshot] = field(default_factory=list, init=False, compare=False)

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        for name in reversed(files.list_dir(self.spark, self.path)):
            version_dir = f"{self.path}/{name}"
            version_match = _VERSION_DIR_PATTERN.fullmatch(name)
            if version_match and files.exists(
                self.spark, f"{version_dir}/{_COMMIT_MARKER}"
            ):
                manifest = json.loads(
                    files.read_text(self.spark, f"{version_dir}/{_MANIFEST_FILE}")
                )
                return Snapshot(
                    self.spark, version_dir, int(version_match[1]), **manifest
                )
        return None

    def draft(self) -> Snapshot:
        """Create the next snapshot, empty and uncommitted, and expire this writer's old ones."""
        latest = self.latest()
        version = latest.number + 1 if latest else 1
        while self._own_drafts and self._own_drafts[0].number < version - KEPT_VERSIONS:
            files.delete_dir(self.spark, self._own_drafts.pop(0).path)
        draft = Snapshot(
            self.spark, f"{self.path}/v{version:010d}-{uuid.uuid4().hex[:12]}", version
        )
        self._own_drafts.append(draft)
        return draft

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or raise ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been committed under {self.path}.")
        return latest

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot."""
        return self.current().read(name)

    def publish(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Commit a single-table snapshot and return the stored table."""
        draft = self.draft()
        stored = draft.write(name, df)
        draft.commit(**notes)
        return stored
