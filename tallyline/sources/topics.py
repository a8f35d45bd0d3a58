"""Topics of UTF-8 encoded titles, backed by a Kafka cluster or a folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, spark_partition_id

from tallyline.plans.partitioning import ROW_INDEX_BITS, row_index_in_partition
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import TITLE_FEED

MESSAGE_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)

_KAFKA_PREFIX = "kafka://"
_FOLDER_PREFIX = "topic:"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``settings`` are Kafka client settings, such as ``security.protocol``.
    """

    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, batch_limit: int | None = None) -> dict[str, str]:
        rate_limit = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": str(batch_limit)}
        )
        return (
            self._client_options()
            | {"subscribe": self.name, "startingOffsets": "earliest"}
            | rate_limit
        )

    def writer_options(self) -> dict[str, str]:
        return self._client_options() | {"topic": self.name}

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("kafka").options(**self.reader_options()).load()

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        return (
            spark.readStream.format("kafka")
            .options(**self.reader_options(batch_limit))
            .load()
        )

    def send(self, messages: DataFrame, batch_name: str) -> None:
        """Write ``key`` and ``value`` at least once: Spark's connector resends an interrupted batch."""
        messages.write.format("kafka").options(**self.writer_options()).save()

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.settings}
        return {f"kafka.{key}": value for key, value in settings.items()}


@dataclass(frozen=True)
class FolderTopic:
    """A folder of Parquet files with Kafka's columns, for deployments and tests without a broker."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return AppendTable(spark, self.path, MESSAGE_SCHEMA).read()

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        return AppendTable(spark, self.path, MESSAGE_SCHEMA).stream(batch_limit)

    def send(self, messages: DataFrame, batch_name: str) -> None:
        """Append ``key`` and ``value`` idempotently per batch name. Offsets increase but are not contiguous."""
        table = AppendTable(messages.sparkSession, self.path, MESSAGE_SCHEMA)
        base_offset = len(table.folder.names()) << ROW_INDEX_BITS
        metadata_columns = {
            "partition": spark_partition_id(),
            "offset": row_index_in_partition() + base_offset,
            "timestamp": current_timestamp(),
        }
        table.append(messages.withColumns(metadata_columns), batch_name)


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return the topic for ``kafka://host:port,host:port/name?setting=value`` or ``topic:folder``."""
    if address.startswith(_FOLDER_PREFIX):
        return FolderTopic(address.removeprefix(_FOLDER_PREFIX))
    parts = urlsplit(address)
    if not (
        address.startswith(_KAFKA_PREFIX) and parts.netloc and parts.path.strip("/")
    ):
        raise ValueError(
            f"{address!r} is neither {_KAFKA_PREFIX}servers/name nor {_FOLDER_PREFIX}folder"
        )
    return KafkaTopic(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))


def encode_titles(feed: DataFrame) -> DataFrame:
    """Encode each non-null title as a message with a null key."""
    return feed.where("title IS NOT NULL").selectExpr(
        "binary(NULL) AS key", "binary(title) AS value"
    )


def decode_titles(messages: DataFrame) -> DataFrame:
    """Decode messages into title feed rows."""
    return messages.selectExpr(
        "`partition` AS partition_no",
        "`offset` AS offset_no",
        "`timestamp` AS received_at",
        "string(value) AS title",
    )


class TitleSource:
    """Reads titles from a topic, starting at the earliest offset, or from the path of a title feed table."""

    def read(self, spark: SparkSession, address: str) -> DataFrame:
        if address.startswith((_KAFKA_PREFIX, _FOLDER_PREFIX)):
            return decode_titles(open_topic(address).read(spark))
        return TITLE_FEED.read(spark, address)

    def stream(
        self, spark: SparkSession, address: str, batch_limit: int | None = None
    ) -> DataFrame:
        if address.startswith((_KAFKA_PREFIX, _FOLDER_PREFIX)):
            return decode_titles(open_topic(address).stream(spark, batch_limit))
        return TITLE_FEED.stream(spark, address, batch_limit)


TITLES = TitleSource()
