"""Parquet tables with idempotent writes.

Each write has a name that serves as its idempotency key, and is committed as the next version (a numbered
subfolder) by a single rename. A retried job or micro-batch finds its name already committed and skips the
write. Names and the latest version are looked up by path, never by listing, so write cost does not grow with
table history. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.session import MAX_BROADCAST_ROWS
from plumewatch.sources.storage import HadoopFileSystem

METADATA_FILE = "_note.json"


class AppendTable:
    """An append-only table. Each write creates a new version, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.files = HadoopFileSystem(spark, folder)
        self.files.make_folder(folder)
        self._n_known = 0

    def read(self, *versions: int) -> DataFrame:
        """Read the rows added by the given versions, or the whole table if none are given."""
        paths = [self.path(version) for version in versions] or [self.folder]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, write_name: str) -> None:
        if not self.has(write_name):
            with self.writing(write_name) as staging_path:
                df.write.parquet(staging_path)

    def has(self, write_name: str) -> bool:
        """Return whether a write with this name has been committed.

        Each write records its name in its commit metadata, and the next write creates a marker folder for it.
        """
        if not re.fullmatch(r"[\w-]+", write_name):
            raise ValueError(
                f"a write's name may hold only letters, digits, '_' and '-', not {write_name!r}"
            )
        return self.last_note().get("name") == write_name or self.files.exists(
            self._marker(write_name)
        )

    def last_write(self) -> int:
        """Return the latest version, or 0 if there is none, by exponential search from the last known version."""
        step = 1
        while self.files.exists(self.path(self._n_known + step)):
            self._n_known, step = self._n_known + step, 2 * step
        candidates = range(self._n_known + 1, self._n_known + step)
        self._n_known += bisect(
            candidates,
            False,
            key=lambda version: not self.files.exists(self.path(version)),
        )
        return self._n_known

    def last_note(self) -> dict:
        version = self.last_write()
        return (
            json.loads(self.files.read_text(f"{self.path(version)}/{METADATA_FILE}"))
            if version
            else {}
        )

    def path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}"

    @contextmanager
    def writing(self, write_name: str, **metadata: object) -> Iterator[str]:
        """Yield a staging path hidden from readers, and commit it with `metadata` if the block succeeds."""
        staging_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        previous_metadata = self.last_note()
        target = self.path(self._n_known + 1)
        yield staging_path
        self.files.write_text(
            f"{staging_path}/{METADATA_FILE}",
            json.dumps(metadata | {"name": write_name}),
        )
        if previous_metadata:
            self.files.make_folder(self._marker(previous_metadata["name"]))
        self.files.move(staging_path, target)

    def _marker(self, write_name: str) -> str:
        return f"{self.folder}/_names/{write_name}"


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows. Every `snapshot_every` writes, it writes a full snapshot instead.
    Reads start from the latest snapshot, so the Parquet files of earlier versions can be deleted, but their
    folders must be kept.

    Spark estimates the size of the changed keys from the compressed files and may broadcast millions of rows.
    With `bulk_changes`, reads count the changes from the Parquet footers and use a sort-merge join if there are
    more than `MAX_BROADCAST_ROWS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        bulk_changes: bool = False,
    ) -> None:
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.bulk_changes = bulk_changes
        self._log = AppendTable(spark, folder, schema)

    def has(self, write_name: str) -> bool:
        return self._log.has(write_name)

    def is_new(self) -> bool:
        return not self._log.last_write()

    def read(self, *columns: str) -> DataFrame:
        """Return the latest row per key, selecting the keys and `columns`, or all columns if none are given."""
        versions = self._current_writes()
        base = self._log.read(*versions[:1])
        if columns:
            base = base.select(*self.keys, *columns)
        if len(versions) < 2:
            return base
        changes = self._log.read(*versions[1:])
        if self.bulk_changes and changes.count() > MAX_BROADCAST_ROWS:
            base = base.hint("merge")
        if len(versions) > 2:
            latest_row = F.max_by(F.struct(*base.columns), "_metadata.file_path")
            changes = (
                changes.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
            )
        return self._overlaid(base, changes.select(*base.columns))

    def upsert(self, changes: DataFrame, write_name: str) -> None:
        """Insert or replace rows by key. `changes` must contain at most one row per key."""
        if self._log.has(write_name):
            return
        versions = self._current_writes()
        snapshot_version = versions.start
        if len(versions) >= self.snapshot_every:
            snapshot_version = versions.stop
            changes = self._overlaid(self.read(), changes)
        with self._log.writing(write_name, snapshot=snapshot_version) as staging_path:
            changes.write.parquet(staging_path)

    def _current_writes(self) -> range:
        """Return the versions from the latest snapshot onward."""
        return range(
            self._log.last_note().get("snapshot", 1), self._log.last_write() + 1
        )

    def _overlaid(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(F.struct(*self.keys).alias("changed_key"))
        return base.join(
            changed_keys, F.struct(*self.keys) == F.col("changed_key"), "left_anti"
        ).unionByName(changes)
