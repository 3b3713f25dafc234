"""Message topics backed by Kafka or by a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.functions.times import MINUTE_MS, epoch_ms
from motorlake.schemas import MESSAGES_SCHEMA
from motorlake.sources import files
from motorlake.sources.tables import TOPIC_OPTIONS, stream_parquet

PUBLICATION_TAG = "publication"
# Message timestamps come from executor and broker clocks, which may lag by up to this much.
CLOCK_SKEW_TOLERANCE_MS = 5 * MINUTE_MS
MESSAGES_PER_BATCH = 10**9
# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
POSITIONS_PER_TASK = 2**33
# JSON decoding is expensive per byte, so use small row groups to spread each file across many tasks.
ROW_GROUP_BYTES = 2 * 2**20


class Topic(Protocol):
    """Interface for publishing and consuming unkeyed messages. Returned messages follow ``MESSAGES_SCHEMA``."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def send(self, bodies_df: DataFrame, publication_id: str) -> DataFrame:
        """Publish each ``body`` as a message tagged with ``publication_id``, then read those messages back."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath.

    ``options``, such as ``kafka.sasl.jaas.config`` and ``maxOffsetsPerTrigger``, are passed through to the connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        """Return options to read from the earliest offset, tolerate retention data loss, and split large partitions."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH)
        } | self.reader_options(spark)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def options_since(
        self, spark: SparkSession, start_time: datetime
    ) -> dict[str, str]:
        """Return options to read messages and their headers from ``start_time`` onward, allowing for clock skew."""
        return self.reader_options(spark) | {
            "startingTimestamp": str(epoch_ms(start_time) - CLOCK_SKEW_TOLERANCE_MS),
            "startingOffsetsByTimestampStrategy": "latest",
            "includeHeaders": "true",
        }

    def send(self, bodies_df: DataFrame, publication_id: str) -> DataFrame:
        spark = bodies_df.sparkSession
        start_time = datetime.now(UTC)
        header = F.struct(
            F.lit(PUBLICATION_TAG).alias("key"),
            F.lit(publication_id).cast("binary").alias("value"),
        )
        records_df = bodies_df.select(
            F.col("body").alias("value"), F.array(header).alias("headers")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records_df.write.format("kafka").options(**options).mode("append").save()
        recent_df = (
            spark.read.format("kafka")
            .options(**self.options_since(spark, start_time))
            .load()
        )
        in_publication = F.exists(
            "headers",
            lambda h: (h["key"] == PUBLICATION_TAG)
            & (h["value"].cast("string") == publication_id),
        )
        return from_kafka_records(recent_df.filter(in_publication))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Select and rename the Kafka connector's columns to match ``MESSAGES_SCHEMA``."""
    return records_df.select("offset", "partition", "timestamp", "value").toDF(
        *MESSAGES_SCHEMA.names
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports one publisher at a time.

    Each publication is written to its own subfolder, and each write task creates a new topic partition. ``options``,
    such as ``maxBytesPerTrigger``, are passed through to the file source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {**TOPIC_OPTIONS, "recursiveFileLookup": "true", **self.options}
        return stream_parquet(spark, self.path, MESSAGES_SCHEMA, **options)

    def send(self, bodies_df: DataFrame, publication_id: str) -> DataFrame:
        spark = bodies_df.sparkSession
        first_partition = self._next_partition(spark)
        envelope_columns = {
            "msg_partition": F.spark_partition_id() + first_partition,
            "msg_offset": F.monotonically_increasing_id() % POSITIONS_PER_TASK,
            "msg_time": F.now(),
        }
        folder = (
            f"{self.path}/{PUBLICATION_TAG}={first_partition:010d}-{publication_id}"
        )
        messages_df = bodies_df.withColumns(envelope_columns).select(
            *MESSAGES_SCHEMA.names
        )
        messages_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        return spark.read.schema(MESSAGES_SCHEMA).parquet(folder)

    def _next_partition(self, spark: SparkSession) -> int:
        """Return the next partition ID. Folders are named by their first partition, so only the latest must be read."""
        folders = files.glob(spark, f"{self.path}/{PUBLICATION_TAG}=*")
        if not folders:
            return 0
        latest_prefix = (
            max(folders).rpartition(f"/{PUBLICATION_TAG}=")[2].partition("-")[0]
        )
        messages_df = spark.read.schema(MESSAGES_SCHEMA).parquet(
            f"{self.path}/{PUBLICATION_TAG}={latest_prefix}-*"
        )
        return messages_df.agg(
            F.coalesce(F.max("msg_partition") + 1, F.lit(int(latest_prefix)))
        ).first()[0]
