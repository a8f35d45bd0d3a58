"""A wide-column table stored as an append-only log of cell versions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.cells import CellColumn, get_latest_versions
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import ORDER_CELLS
from tallyline.storage import Location


class CellTable:
    """A table of cell versions. Each version is timestamped, so multiple jobs can write in any order.

    The table is partitioned by column family, so reads skip the files of families they do not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        families: Sequence[str],
        columns: Iterable[str] = (),
    ) -> None:
        """Open the table for writing ``columns``, creating it with ``families`` if it does not exist."""
        families_file = Location(spark, path) / "_families.json"
        exists = families_file.exists()
        self.families: list[str] = (
            json.loads(families_file.read_text()) if exists else list(families)
        )
        for column in columns:
            if CellColumn.parse(column).family not in self.families:
                raise ValueError(
                    f"column {column!r} is in none of the table's families {self.families}"
                )
        if not exists:
            families_file.create_text(json.dumps(self.families))
        self.versions = AppendTable(
            spark, path, ORDER_CELLS.schema, partition_by=["family"]
        )

    def upsert(self, cells: DataFrame, batch_id: str) -> None:
        """Write cell versions, unless ``batch_id`` has already been written."""
        self.versions.append(cells, batch_id)

    def read(self) -> DataFrame:
        """Return the latest version of each cell."""
        return get_latest_versions(self.versions.read())
