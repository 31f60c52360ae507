"""Publish the four score fields in real time from a stream of raw model results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumewatch.model.alignment import RESULT_SCHEMA
from plumewatch.operators.alignment import align_ordered_scores
from plumewatch.schema import SCORE_FIELDS
from plumewatch.session import cached
from plumewatch.settings import Settings
from plumewatch.sources.tables import AppendTable
from plumewatch.streaming.job import StreamingJob
from plumewatch.streaming.tails import DeviceTails


class ScoreAligner(StreamingJob):
    """Streaming version of `operators.alignment.align_scores`. Keeps each device's last two rows as state."""

    name = "aligned_scores"

    def __init__(
        self, spark: SparkSession, settings: Settings, inferences: DataFrame
    ) -> None:
        super().__init__(spark, settings)
        self.inferences = inferences
        schema = f"seq bigint, device_id string, {RESULT_SCHEMA}"
        self._scores = AppendTable(spark, settings.table_folder(self.name), schema)
        self._tails = DeviceTails(
            spark,
            f"{self.checkpoint}/tails",
            "measurement double, forecast double",
            size=2,
        )

    def start(self) -> StreamingQuery:
        inferences_df = self.inferences.select(
            "seq", "device_id", "measurement", "forecast", "raw_score"
        )
        return self.for_each_batch(inferences_df, self._align)

    def read(self) -> DataFrame:
        return self._scores.read()

    def _align(self, batch_df: DataFrame, batch_name: str) -> None:
        config = self.settings.model
        ordered_df = self._tails.before(batch_df, ["seq"], reach=self._tails.size)
        with cached(
            align_ordered_scores(ordered_df, config.warmup_rows, config.error_lag)
        ) as scores_df:
            self._scores.append(
                scores_df.filter("is_new").select(
                    "seq", "device_id", "record_number", *SCORE_FIELDS
                ),
                batch_name,
            )
            self._tails.save(scores_df, batch_name)
