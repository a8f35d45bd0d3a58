"""Parquet input tables for the jobs. The standard tables have explicit schemas.

``seq`` is a unique sequence number that gives a record's ingestion order within its table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyline.storage import Location

# By default, a file stream skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "100000d"


def file_stream(
    spark: SparkSession, batch_limit: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, up to ``batch_limit`` files per micro-batch."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader
        if batch_limit is None
        else reader.option("maxFilesPerTrigger", batch_limit)
    )


@dataclass(frozen=True)
class Table:
    """The name and schema of an input table, stored as a single Parquet file or a directory of them."""

    name: str
    schema: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self._declared_columns(spark.read.schema(self.schema).parquet(path))

    def stream(
        self, spark: SparkSession, path: str, batch_limit: int | None = None
    ) -> DataFrame:
        if Location(spark, path).is_file():
            # File streams require a directory or a glob, so convert the file path to a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return self._declared_columns(
            file_stream(spark, batch_limit).schema(self.schema).parquet(path)
        )

    def read_in(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def stream_in(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table from its default path under ``data_dir``."""
        return self.stream(spark, self.path_in(data_dir))

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def _declared_columns(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, dropping any extra ones added by partition discovery."""
        return df.selectExpr(*StructType.fromDDL(self.schema).names)


class InferredSchemaTable:
    """A user-provided table whose schema is inferred from its existing files."""

    def stream(
        self, spark: SparkSession, path: str, batch_limit: int | None = None
    ) -> DataFrame:
        return Table(path, spark.read.parquet(path).schema.toDDL()).stream(
            spark, path, batch_limit
        )


INFERRED_SCHEMA_TABLE = InferredSchemaTable()
RIDE_EVENTS = Table(
    "ride_events",
    "seq bigint, ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, "
    "start_lon float, start_lat float, end_lon float, end_lat float, "
    "passenger_cnt smallint, taxi_id bigint, driver_id bigint, received_at timestamp",
)
RIDE_FARES = Table(
    "ride_fares",
    "seq bigint, ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, "
    "payment_type string, tip float, tolls float, total_fare float, received_at timestamp",
)
RIDE_LINES = Table("ride_lines", "seq bigint, file_name string, line string")
FARE_LINES = Table("fare_lines", "seq bigint, file_name string, line string")
ORDER_LINES = Table("order_lines", "seq bigint, file_name string, line string")
BOOK_ORDERS = Table(
    "book_orders", "order_id bigint, customer_name string, book string, price double"
)
TITLE_FEED = Table(
    "title_feed",
    "seq bigint, partition_no int, offset_no bigint, received_at timestamp, title string",
)
ORDER_CELLS = Table(
    "order_cells",
    "seq bigint, row_key string, family string, qualifier string, ts_ms bigint, cell_value string",
)
TEXT_LINES = Table("text_lines", "seq bigint, line string")
DOCUMENTS = Table("documents", "doc_id bigint, text string, lang string")
LOOKUP_PROBES = Table("lookup_probes", "probe_id bigint, probe string")
SIDE_LINES = Table("side_lines", "line_no bigint, line string")
SIDE_NUMBERS = Table("side_numbers", "num int")
