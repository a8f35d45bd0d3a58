"""Evaluation report comparing model and baseline error on held-out data."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyline.storage import Location

log = logging.getLogger(__name__)

REPORT_NAME = "held_out_error.json"


def write_predictions(
    scored: DataFrame, label_col: str, prediction_col: str, output: str
) -> DataFrame:
    """Write the scored rows to ``predictions`` under ``output``, along with an MAE and MSE report.

    ``scored`` must have the baseline prediction in a ``baseline`` column, which is dropped from the returned rows.
    """
    spark = scored.sparkSession
    path = f"{output}/predictions"
    scored.write.parquet(path)
    predictions = spark.read.schema(scored.schema).parquet(path)

    metrics = [count(label_col).alias("rows")]
    for prefix, column in (("model", prediction_col), ("baseline", "baseline")):
        error = col(column) - col(label_col)
        metrics += [
            avg(F.abs(error)).alias(f"{prefix}_mae"),
            avg(error * error).alias(f"{prefix}_mse"),
        ]
    report = json.dumps(predictions.agg(*metrics).first().asDict())
    log.info("held-out error of %s: %s", prediction_col, report)
    Location(spark, f"{output}/{REPORT_NAME}").create_text(report)
    return predictions.drop("baseline")
