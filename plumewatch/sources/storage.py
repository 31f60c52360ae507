"""Shared scratch storage and file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from pathlib import PurePath

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class HadoopFileSystem:
    """Wrapper around the Hadoop `FileSystem` for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def depth(self, path: str) -> int:
        """Return the number of path components below the file system root."""
        return self._system.makeQualified(self._path(path)).depth()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for libraries that are unaware of Hadoop's default file system."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, label: str) -> str:
        """Create a folder that is deleted when the application exits."""
        folder = f"{parent}/plumewatch-{label}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    def matching(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        )

    def move(self, source: str, target: str) -> None:
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def stamp_in_order(self, folder: str) -> list[str]:
        """Set increasing modification times on part files in write order, since file streams read oldest first."""
        parts = sorted(self.matching(f"{folder}/part-*"), key=_task_and_file_number)
        mtimes = [0]
        for part in parts:
            mtimes.append(max(mtimes[-1], time.time_ns() // 1_000_000) + 1)
            self._set_time(part, mtimes[-1])
        for part, mtime in zip(parts[:2], mtimes[1:]):
            if (
                self._system.getFileStatus(self._path(part)).getModificationTime()
                != mtime
            ):
                raise OSError(
                    f"{folder} does not keep file times to the millisecond, so it cannot hold ordered topics"
                )
        return parts

    def _set_time(self, path: str, mtime_ms: int) -> None:
        self._system.setTimes(self._path(path), mtime_ms, -1)


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _task_and_file_number(part: str) -> tuple[int, ...]:
    return tuple(
        map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", base_name(part)).groups())
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under `spark.checkpoint.dir`. A checkpoint directory is optional only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not _is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.gettempdir()
    return HadoopFileSystem(spark, root).make_temporary_folder(root, label)


def require_shared_storage(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if `path` resolves to node-local storage on a cluster.

    A shared mount must be given as an explicit `file:` URI or be located under `spark.checkpoint.dir`.
    """
    if (
        _is_local_mode(spark)
        or path.startswith("file:")
        or not HadoopFileSystem(spark, path).uri(path).startswith("file:")
    ):
        return
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if not (checkpoint_dir and PurePath(path).is_relative_to(checkpoint_dir)):
        raise ValueError(
            f"{path} is local to each machine; name a shared store, or a shared mount as file://..."
        )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Truncate lineage by writing to shared scratch storage and reading back. The data survives executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
