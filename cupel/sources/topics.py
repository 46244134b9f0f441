"""Topic subscriptions backed by Kafka or a directory of archived messages. Both produce the same schema."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.schemas import MESSAGE
from cupel.sources.location import Location
from cupel.sources.segments import SegmentFolder

SALES = "transactions"
REFUNDS = "refunds"
CUSTOMER_CHANGES = "customer_changes"

# Messages on this topic carry no event. They only advance event time to their timestamp.
HEARTBEAT_TOPIC = "_heartbeat"

MAX_MESSAGES_PER_TRIGGER = 100_000


def is_heartbeat() -> Column:
    """Build a predicate that matches heartbeat messages."""
    return col("topic") == HEARTBEAT_TOPIC


@dataclass(frozen=True)
class TopicSource:
    """A message source: either Kafka bootstrap servers (``host:port``) or the path of a ``SegmentFolder``.

    ``starting`` applies only to a job's first run; restarts resume from the checkpoint. Offsets that the broker
    no longer retains do not fail the job. Kafka requires Spark's ``spark-sql-kafka`` package.
    """

    address: str
    starting: Literal["latest", "earliest"] = "latest"
    max_messages: int = MAX_MESSAGES_PER_TRIGGER

    def subscribe(
        self, spark: SparkSession, checkpoint: str, *topics: str
    ) -> DataFrame:
        """Return a stream of messages from ``topics`` for the job checkpointed at ``checkpoint``."""
        if "/" not in self.address:
            return spark.readStream.load(
                format="kafka", **self.kafka_options(*topics)
            ).select(*MESSAGE.names)

        archive = SegmentFolder(Location(spark, self.address))
        start_marker = Location(spark, checkpoint) / "first-start.json"
        if not start_marker.exists():
            start_marker.create_json(
                max(archive.segments(), default=None)
                if self.starting == "latest"
                else None
            )
        return archive.stream(self.max_messages, after=start_marker.read_json()).filter(
            col("topic").isin(*topics)
        )

    def kafka_options(self, *topics: str) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.address,
            "subscribe": ",".join(topics),
            "startingOffsets": self.starting,
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.max_messages),
        }
