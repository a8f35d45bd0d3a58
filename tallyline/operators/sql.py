"""Helpers for registering temp views, conforming results to a schema and profiling tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, lit, struct
from pyspark.sql.types import FractionalType, IntegralType, StructType

from tallyline.sources.literals import parse_schema


def register(df: DataFrame, name: str, columns: Sequence[str] = ()) -> DataFrame:
    """Register the DataFrame, or only the given columns, as a session temp view and return the view."""
    (df.select(*columns) if columns else df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def conform_to_schema(
    df: DataFrame, target_schema: StructType | str, *, by_position: bool = False
) -> DataFrame:
    """Cast a DataFrame to the target schema, matching columns by name or by position.

    Raises ``ValueError`` if there are missing or extra columns, if a type cannot be cast, or if casting
    to an integer type would truncate fractional values.
    """
    schema = parse_schema(target_schema)
    mismatch_message = (
        f"{df.schema.simpleString()} does not fit {schema.simpleString()}"
    )
    if len(df.columns) != len(schema):
        raise ValueError(mismatch_message)
    if by_position:
        df = df.toDF(*schema.names)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    for field in schema:
        data_type = actual_types.get(field.name.lower())
        if data_type is None or (
            isinstance(data_type, FractionalType)
            and isinstance(field.dataType, IntegralType)
        ):
            raise ValueError(mismatch_message)
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise ValueError(mismatch_message) from error


def profile_table(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per column of the table with its data type and null count, using a single scan."""
    table = spark.table(name)
    column_stats = [
        struct(
            lit(position).alias("column_no"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(table[position - 1]).alias("filled"),
        )
        for position, (column, data_type) in enumerate(table.dtypes, start=1)
    ]
    return (
        table.agg(count("*").alias("row_count"), array(*column_stats).alias("facts"))
        .selectExpr("row_count", "inline(facts)")
        .selectExpr(
            "column_no",
            "column_name",
            "data_type",
            "row_count",
            "row_count - filled AS null_count",
        )
    )
