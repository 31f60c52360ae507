"""Migrate the raw topics to new topics with different partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.routing import home_partition
from plumewatch.schema import MESSAGE_COLUMNS
from plumewatch.settings import Settings
from plumewatch.sources.messages import decode_messages
from plumewatch.sources.topics import parse_topic_names
from plumewatch.streaming.dead_letters import DeadLetters
from plumewatch.streaming.job import StreamingJob


class TopicResizer(StreamingJob):
    """Copies each raw topic, from the earliest offset, to a new topic with `suffix` appended to its name.

    Partition counts come from `topic_partitions`. Values are copied byte for byte. Keys are derived from the payload,
    so a device spread across partitions is routed back to a single partition, with its message order preserved.
    Unparseable messages go to `dead_letters`. With file-based topics, the new topics form the log named by `log`,
    which other jobs consume through the `raw_log` setting.
    """

    name = "resizer"

    def __init__(
        self, spark: SparkSession, settings: Settings, suffix: str = "_v2"
    ) -> None:
        super().__init__(spark, settings)
        self.suffix = suffix
        self.log = settings.raw_log + suffix
        self.resized = settings.topics(
            spark,
            self.log,
            [name + suffix for name in parse_topic_names(settings.raw_topics)],
        )
        self.dead_letters = DeadLetters(spark, settings, self.name)

    def start(self) -> StreamingQuery:
        decoded_df = decode_messages(self.settings.raw(self.spark).stream())
        return self.for_each_batch(
            self._routed(decoded_df), self._move, has_state=False
        )

    def _routed(self, decoded_df: DataFrame) -> DataFrame:
        """Add the target topic and partition. Both are cached with the batch, which `send` reads more than once."""
        partition_counts = [
            self.settings.partitions(topic) for topic in self.resized.names
        ]
        counts_by_topic = F.map_from_arrays(
            F.lit(list(self.resized.names)), F.lit(partition_counts)
        )
        new_topic = F.concat("topic", F.lit(self.suffix))
        return decoded_df.withColumns(
            {"new_topic": new_topic, "n_partitions": counts_by_topic[new_topic]}
        ).selectExpr(
            *MESSAGE_COLUMNS,
            "device_id",
            "if(readable, NULL, reason) AS reason",
            "new_topic",
            f"if(readable, {home_partition('device_id', 'n_partitions')}, NULL) AS new_partition",
        )

    def _move(self, routed_df: DataFrame, batch_name: str) -> None:
        output_df = self.dead_letters.divert(routed_df, batch_name).selectExpr(
            "new_topic AS topic",
            "new_partition AS partition_no",
            "binary(device_id) AS msg_key",
            "msg_value",
            "msg_offset AS old_offset",
            "partition_no AS old_partition",
        )
        self.resized.send(
            output_df, F.col("msg_value"), ["old_offset", "old_partition"], batch_name
        )
