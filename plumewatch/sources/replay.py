"""Replay stored rows in arrival order to backtest or dry-run a streaming job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from plumewatch.sources.csv_files import write_lines
from plumewatch.sources.storage import (
    HadoopFileSystem,
    base_name,
    create_scratch_folder,
)

MIN_BATCHES = 3
ROWS_PER_BATCH = 500_000
ROWS_PER_FILE = 5_000


class Replay:
    """Moves files from the staging folder `stage` into a watched folder in ordered batches."""

    def __init__(
        self,
        fs: HadoopFileSystem,
        staging_path: str,
        pending: list[str],
        folder: str,
        files_per_batch: int,
    ) -> None:
        self._files, self._waiting = fs, pending
        self.stage = staging_path
        self.folder = folder
        self.files_per_batch = files_per_batch
        fs.make_folder(folder)

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        n_rows: int,
        order_by: Sequence[str],
        folder: str,
        rows_per_batch: int = ROWS_PER_BATCH,
    ) -> Replay:
        """Stage rows as Parquet files range-partitioned by `order_by`.

        Batch size is capped, so larger inputs produce more batches.
        """
        spark = df.sparkSession
        n_batches = max(MIN_BATCHES, math.ceil(n_rows / rows_per_batch))
        files_per_batch = min(
            n_rows // n_batches // ROWS_PER_FILE + 1,
            spark.sparkContext.defaultParallelism,
        )
        staging_path = f"{create_scratch_folder(spark, 'replay')}/rows"
        df.repartitionByRange(n_batches * files_per_batch, *order_by).write.parquet(
            staging_path
        )
        fs = HadoopFileSystem(spark, staging_path)
        return cls(
            fs, staging_path, fs.stamp_in_order(staging_path), folder, files_per_batch
        )

    @classmethod
    def of_lines(cls, lines: DataFrame, folder: str) -> Replay:
        """Stage numbered lines as their original CSV deliveries, ordered by name."""
        staging_path = f"{create_scratch_folder(lines.sparkSession, 'replay')}/lines"
        write_lines(lines, staging_path)
        fs = HadoopFileSystem(lines.sparkSession, staging_path)
        deliveries = sorted(fs.matching(f"{staging_path}/file_name=*"), key=unquote)
        return cls(
            fs,
            staging_path,
            deliveries,
            folder,
            max(1, math.ceil(len(deliveries) / MIN_BATCHES)),
        )

    @property
    def finished(self) -> bool:
        return not self._waiting

    def release_batch(self) -> None:
        batch, self._waiting = (
            self._waiting[: self.files_per_batch],
            self._waiting[self.files_per_batch :],
        )
        for path in batch:
            self._files.move(path, f"{self.folder}/{base_name(path)}")

    def release_all(self) -> None:
        while not self.finished:
            self.release_batch()
