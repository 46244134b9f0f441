"""Replay stored rows through the streaming jobs to reprocess history with the same code that runs live."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cupel.schemas import MESSAGE
from cupel.session import shuffle_partitions
from cupel.sources.location import Location
from cupel.sources.segments import SegmentFolder
from cupel.sources.topics import HEARTBEAT_TOPIC, MAX_MESSAGES_PER_TRIGGER, TopicSource
from cupel.streaming.runs import StreamRunConfig

ARRIVAL_ORDER = ("timestamp", "partition", "offset")
OFFSET_ORDER = ("offset",)

END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)

_SEGMENTS_PER_BATCH = 8

# At this limit, a full batch gives each task a few thousand rows. More tasks would only add state files to commit.
_MAX_STATE_PARTITIONS = 16


def create_heartbeat(spark: SparkSession, timestamp: datetime) -> DataFrame:
    """Create a message that advances the watermark, so windows close even when their topic is idle."""
    df = spark.range(1, numPartitions=1).select(
        lit(HEARTBEAT_TOPIC).alias("topic"), lit(timestamp).alias("timestamp")
    )
    return df.to(MESSAGE)


@dataclass(frozen=True)
class Replay:
    """A segment folder and the run configuration to process it in batches of at most ``batch_rows`` rows."""

    archive: SegmentFolder
    run: StreamRunConfig
    batch_rows: int

    @classmethod
    def plan(
        cls,
        schema: StructType,
        folder: Location,
        batch_rows: int = MAX_MESSAGES_PER_TRIGGER,
    ) -> "Replay":
        """Prepare a replay without publishing any rows. ``batch_rows`` defaults to the live jobs' per-trigger limit."""
        archive = SegmentFolder.create(
            folder / "segments", schema, max(batch_rows // _SEGMENTS_PER_BATCH, 1)
        )
        return cls(
            archive,
            StreamRunConfig((folder / "checkpoint").path, interval=None),
            batch_rows,
        )

    @classmethod
    def of_messages(
        cls,
        messages: DataFrame,
        folder: Location,
        order_by: Sequence[str] = ARRIVAL_ORDER,
        batch_rows: int = MAX_MESSAGES_PER_TRIGGER,
        drain: bool = False,
    ) -> "Replay":
        """Publish archived messages. ``drain`` appends a final heartbeat to flush the job's buffered results."""
        messages = messages.to(MESSAGE)
        replay = cls.plan(MESSAGE, folder, batch_rows)
        if drain:
            messages = messages.union(
                create_heartbeat(messages.sparkSession, END_OF_TIME)
            )
        replay.archive.publish(messages, order_by)
        return replay

    @property
    def source(self) -> TopicSource:
        """A topic source that reads the published messages from the earliest offset."""
        return TopicSource(self.archive.folder.path, "earliest", self.batch_rows)

    def stream(self) -> DataFrame:
        """Return all published rows as a streaming DataFrame."""
        return self.archive.stream(self.batch_rows)

    def run_per_core(self) -> StreamRunConfig:
        """Return ``run`` with one state partition per core a batch can use, capped at the session's shuffle partitions.

        The cluster and its shuffle partitions are sized for full tables, but a longer history means more batches, not
        larger ones. Every batch opens and commits each state partition regardless of its row count, and each of these
        tasks sends the driver a metric for every partition. A cluster that is still starting reports few cores, so
        the core count is raised to at least one task per segment in a batch.
        """
        spark = self.archive.folder.spark
        num_tasks = max(spark.sparkContext.defaultParallelism, _SEGMENTS_PER_BATCH)
        return replace(
            self.run,
            state_partitions=min(
                num_tasks, _MAX_STATE_PARTITIONS, shuffle_partitions(spark)
            ),
        )


def get_max_rows_per_trigger(df: DataFrame, min_batches: int) -> int:
    """Return the live jobs' per-trigger row limit, lowered if it would yield fewer than ``min_batches`` batches."""
    half_batch_size = df.count() // (2 * min_batches - 1)
    return min(max(2 * half_batch_size, 1), MAX_MESSAGES_PER_TRIGGER)
