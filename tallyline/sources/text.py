"""Read plain or gzipped UTF-8 text files as rows of ``file_name`` and ``line``."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from tallyline.sources.tables import file_stream
from tallyline.storage import Location

_LINE_SCHEMA = "line string"


class TextFiles:
    """A recursive reader for text files at a path or glob. ``file_name`` is relative to the base directory.

    Gzip files are not splittable, so each is read by a single task. Many medium-sized files scale best.
    """

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        lines = spark.read.schema(_LINE_SCHEMA).text(path, recursiveFileLookup=True)
        return lines.select(_file_name(spark, path), "line")

    def stream(
        self, spark: SparkSession, input_dir: str, batch_limit: int | None = None
    ) -> DataFrame:
        lines = (
            file_stream(spark, batch_limit)
            .schema(_LINE_SCHEMA)
            .text(input_dir, recursiveFileLookup=True)
        )
        return lines.select(_file_name(spark, input_dir), "line")


def _file_name(spark: SparkSession, path: str) -> Column:
    root = Location(spark, re.sub(r"[^/]*[*?\[{].*", "", path) or ".")
    base_depth = root.depth() - root.is_file()
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?/([^/]+/){{{base_depth}}}", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")


TEXT_FILES = TextFiles()
