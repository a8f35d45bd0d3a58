"""Text output: raw lines, tab-separated reports and the console."""

from __future__ import annotations

import json
import sys
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from tallyline.plans.partitioning import row_index_in_partition
from tallyline.storage import Location

_BYTE_ORDER_MARK = "\ufeff"

# Whitespace is preserved. Values are quoted only if they are empty or contain a tab or a quote.
TAB_SEPARATED = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_lines(
    lines: DataFrame,
    output_dir: str,
    *,
    gzip: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write the ``line`` column as one text file per task. Nulls are written as empty lines.

    Readers strip a byte order mark (BOM) at the start of a file, so if the first line starts with
    one, an extra BOM is prepended to make it round-trip unchanged.
    """
    line = col("line")
    needs_bom = (col("_place") == 0) & line.startswith(_BYTE_ORDER_MARK)
    (
        lines.select(line, row_index_in_partition().alias("_place"))
        .select(
            when(needs_bom, concat(lit(_BYTE_ORDER_MARK), line))
            .otherwise(line)
            .alias("line")
        )
        .write.mode(mode)
        .option("maxRecordsPerFile", 0)
        .text(output_dir, compression="gzip" if gzip else "none")
    )


def overwrite_tab_separated(df: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with headerless TSV files, one per partition."""
    df.write.mode("overwrite").options(**TAB_SEPARATED).csv(output_dir)


def overwrite_tab_separated_table(
    df: DataFrame, table_name: str, output_dir: str
) -> None:
    """Overwrite a catalog table, first creating it at ``output_dir`` if it does not exist."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table_name):
        metadata_json = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": table_name}
        ).first()[0]
        table_location = json.loads(metadata_json).get("location")
        if not (
            table_location
            and Location(spark, table_location).is_same(Location(spark, output_dir))
        ):
            raise ValueError(
                f"the table {table_name} is already declared over another folder than {output_dir}"
            )
    else:
        spark.catalog.createTable(
            table_name, output_dir, "csv", df.schema, **TAB_SEPARATED
        )
    df.write.insertInto(table_name, overwrite=True)


def print_rows(df: DataFrame, file: TextIO | None = None) -> None:
    """Print every row as a tab-separated line, fetching one partition at a time."""
    string_cols = [
        coalesce(col(name).cast("string"), lit("null")) for name in df.columns
    ]
    for (line,) in df.select(concat_ws("\t", *string_cols)).toLocalIterator():
        print(line, file=file or sys.stdout)
