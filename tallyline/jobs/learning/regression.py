"""Log-linear regression of a positive label on trip distance, duration and hour of day.

Fitting in log space makes errors relative, so an occasional outlier that is off by a factor of ten has
little influence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, log

from tallyline.plans.lineage import ScratchSpace

_RIDGE_PENALTY = 1e-4
_BINS_PER_UNIT = 20
_MAX_LOG_VALUE = 50


@dataclass(frozen=True)
class LogLinear:
    """Model of ``log(label)`` as a weighted sum of the SQL expressions ``terms``, plus an intercept per ``hour``.

    ``measures`` are the log-scale input columns. The terms are smooth functions of them.
    """

    label: str
    measures: Sequence[str]
    terms: Sequence[str]

    def fit(self, examples: DataFrame) -> LinearRegressionModel:
        """Fit the model in a single pass over all examples with a positive label.

        Examples are binned by hour and by measure, in bins about 5% wide. Each bin is averaged into one
        weighted row, so the solver's input does not grow with the number of trips.
        """
        bins = (floor(col(measure) * _BINS_PER_UNIT) for measure in self.measures)
        features = [
            *(f"avg({term})" for term in self.terms),
            *(f"double(hour = {hour})" for hour in range(24)),
        ]
        bin_averages = (
            examples.where(f"{self.label} > 0")
            .groupBy("hour", *bins)
            .agg(
                array_to_vector(expr(f"array({', '.join(features)})")).alias(
                    "features"
                ),
                avg(log(self.label)).alias("label"),
                count("*").alias("weight"),
            )
        )
        with ScratchSpace(examples.sparkSession) as scratch:
            bin_averages = scratch.materialize(bin_averages)
            if bin_averages.isEmpty():
                raise ValueError(f"there are no examples to learn {self.label} from")
            return LinearRegression(
                solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
            ).fit(bin_averages)

    def prediction(self, model: LinearRegressionModel) -> Column:
        """Build the prediction as a native SQL expression that supports codegen. The result is finite and positive."""
        weights = model.coefficients.toArray().tolist()
        weighted_sum = " + ".join(
            f"({weight}D) * {term}"
            for weight, term in zip(weights, self.terms, strict=False)
        )
        intercepts = ", ".join(
            f"{model.intercept + weight}D" for weight in weights[len(self.terms) :]
        )
        return expr(
            f"exp(least(greatest({weighted_sum} + array({intercepts})[hour], -{_MAX_LOG_VALUE}), {_MAX_LOG_VALUE}))"
        )
