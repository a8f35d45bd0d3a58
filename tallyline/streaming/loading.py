"""Load raw text lines into a typed table and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyline.sinks.tables import SinkTable
from tallyline.sources.records import RecordFormat
from tallyline.streaming.run import StreamRun


@dataclass(frozen=True)
class LoadedRecords:
    """A table that stores each input line in either the ``status=valid`` or the ``status=quarantined`` partition."""

    table: SinkTable
    columns: Sequence[str]
    line_columns: Sequence[str]

    def read(self) -> DataFrame:
        return self.table.read().where("status = 'valid'").select(*self.columns)

    def stream(self) -> DataFrame:
        return self.table.stream().where("status = 'valid'").select(*self.columns)

    def quarantined(self) -> DataFrame:
        """Return the raw invalid lines, each with its rejection ``reason``."""
        return (
            self.table.read()
            .where("status = 'quarantined'")
            .select(*self.line_columns, "reason")
        )


def load_records(
    run: StreamRun,
    name: str,
    lines: DataFrame,
    record_format: RecordFormat,
    columns: Sequence[str],
    strict: bool,
    text: str = "line",
) -> LoadedRecords:
    """Parse each new line once, and write the selected typed ``columns`` and quarantined lines in one commit.

    With ``strict``, an invalid line fails the stage and nothing from its micro-batch is committed.
    """
    parsed_lines = record_format.parse(lines, text, strict=strict).selectExpr(
        *(column for column in lines.columns if column != text),
        *(column for column in columns if column not in lines.columns),
        f"if(reason IS NULL, NULL, {text}) AS {text}",
        "reason",
        "if(reason IS NULL, 'valid', 'quarantined') AS status",
    )
    return LoadedRecords(
        run.to_table(name, parsed_lines, ["status"]), columns, lines.columns
    )
