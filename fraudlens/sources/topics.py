"""Message topics backed by Kafka or by a folder of files.

Topics are read with the ``schemas.MESSAGE_LOG`` schema and written from a DataFrame's ``value`` string column.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from fraudlens.functions.timestamps import from_epoch_micros
from fraudlens.schemas import MESSAGE_LOG
from fraudlens.sources.filesystem import Folder
from fraudlens.sources.folders import read_folder_stream

# Valid starting positions for a new subscriber, and the default limit on Kafka messages per micro-batch.
START_POSITIONS = ("earliest", "latest")
MESSAGES_PER_BATCH = 5_000
# A Kafka message ID packs the partition into the high bits and the offset into this many low bits.
OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options``, such as ``kafka.security.protocol``, are passed through to the connector. Delivery is
    at-least-once, so consumers should deduplicate by ``message_id``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, start: str, batch_limit: int | None) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
            "maxOffsetsPerTrigger": str(batch_limit or MESSAGES_PER_BATCH),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.compression.type": "gzip",
        }
        return {**defaults, **self.options}

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: str,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream up to ``batch_limit`` messages per micro-batch, using all cores regardless of partition count."""
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return to_message_log(
            reader.options(**self.source_options(start, batch_limit)).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.select("value").write.format("kafka").options(
            **self.sink_options()
        ).save()

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            messages_df.select("value")
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as text files with one message per line.

    It is written either by ``publish`` or by a single stream with exactly-once semantics. Messages have no ID,
    and their arrival time is the file's modification time.
    """

    path: str

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: str,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream the folder, reading up to ``batch_limit`` files per micro-batch."""
        lines_df = _stream_new_files(
            spark, "text", "value string", self.path, checkpoint, start, batch_limit
        )
        return lines_df.select(
            lit(None).cast("bigint").alias("message_id"),
            lit(0).alias("topic_partition"),
            _to_utc("_metadata.file_modification_time").alias("arrived_at"),
            "value",
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the messages atomically, so subscribers never see a partial write."""
        root = Folder(messages_df.sparkSession, self.path)
        name = uuid.uuid4().hex
        staging_folder = root / f"_pending-{name}"
        messages_df.select("value").write.text(staging_folder.path)
        staging_folder.rename_to(root / name)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            messages_df.select("value")
            .writeStream.format("text")
            .option("path", self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ``value`` of every message published so far."""
        return spark.read.text(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class RecordedTopic:
    """A read-only topic replayed from Parquet files, with each message's ID, partition and arrival time."""

    path: str

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: str,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream the folder, reading up to ``batch_limit`` files per micro-batch."""
        return _stream_new_files(
            spark, "parquet", MESSAGE_LOG, self.path, checkpoint, start, batch_limit
        )


Sink = KafkaTopic | FolderTopic
Source = KafkaTopic | FolderTopic | RecordedTopic


def resolve_topic(location: str, options: Mapping[str, str] | None = None) -> Sink:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` otherwise."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), options or {})
    return FolderTopic(location)


def to_message_log(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message log schema."""
    return kafka_df.select(
        (shiftleft(col("partition").cast("bigint"), OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        col("partition").alias("topic_partition"),
        _to_utc("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("value"),
    )


def _validate_start_position(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(
            f"start must be one of {', '.join(START_POSITIONS)}, not {start!r}"
        )
    return start


def _to_utc(timestamp_column: str) -> Column:
    return from_epoch_micros(unix_micros(timestamp_column))


def _stream_new_files(
    spark: SparkSession,
    file_format: str,
    schema: str,
    path: str,
    checkpoint: str,
    start: str,
    batch_limit: int | None,
) -> DataFrame:
    """Stream files from a folder.

    ``latest`` skips files modified before the stream first started. That time is stored with the checkpoint.
    """
    stream_df = read_folder_stream(spark, path, file_format, schema, batch_limit)
    if _validate_start_position(start) == "earliest":
        return stream_df
    first_started_at = (
        (Folder(spark, checkpoint) / "first-start").create().modified_at()
    )
    return stream_df.filter(
        col("_metadata.file_modification_time") >= lit(first_started_at)
    )
