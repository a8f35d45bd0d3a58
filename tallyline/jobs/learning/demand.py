"""Hourly pickup forecasts for the busiest cells."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.functions.numbers import floor_div
from tallyline.functions.times import HOUR_S, timestamp_literal, seconds_between
from tallyline.jobs import job
from tallyline.jobs.learning.evaluation import write_predictions
from tallyline.operators.ranking import top_per_group
from tallyline.operators.taxi import city_pickups
from tallyline.plans.lineage import ScratchSpace
from tallyline.sources.tables import RIDE_EVENTS

# The pickup count at which a cell's own daily seasonality and the citywide seasonality are weighted equally.
_CITY_SEASONALITY_WEIGHT = 500


@job(events=RIDE_EVENTS)
def forecast_pickups(
    events: DataFrame,
    cutoff: datetime,
    output: str,
    *,
    cells: int = 20,
    hours: int = 48,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Forecast hourly pickups after ``cutoff`` for the cells that had the most pickups before it.

    Each forecast is the cell's daily pickup rate times that hour's share of daily pickups. For cells with
    few pickups, the share is smoothed toward the citywide share. The forecasts and an error report, with
    the cell's hourly mean as the baseline, are written to the new directory ``output``.
    """
    hour_offset = floor_div(
        seconds_between(timestamp_literal(cutoff), "start_time"), HOUR_S
    ).alias("hour_no")
    time_of_day = expr("pmod(hour_no, 24) AS time_of_day")
    with ScratchSpace(events.sparkSession) as scratch:
        hourly_counts = (
            city_pickups(events, grid)
            .groupBy("cell_id", hour_offset)
            .agg(count("*").alias("pickups"))
        )
        hourly_counts = scratch.materialize(hourly_counts)
        history = hourly_counts.where("hour_no < 0")

        # Weight days by their share of pickups, so an outlier date far in the past does not dilute the rate.
        daily_totals = history.groupBy(floor_div(col("hour_no"), 24)).agg(
            F.sum("pickups").alias("pickups")
        )
        effective_days = "pow(sum(pickups), 2) / sum(pow(pickups, 2))"
        city_stats = daily_totals.selectExpr(
            f"struct(sum(pickups) AS total, {effective_days} AS days)"
        )
        cell_totals = history.groupBy("cell_id").agg(
            F.sum("pickups").alias("cell_total")
        )
        city_seasonality = history.groupBy(time_of_day).agg(
            F.sum("pickups").alias("city_then")
        )
        cell_seasonality = history.groupBy("cell_id", time_of_day).agg(
            F.sum("pickups").alias("cell_then")
        )

        smoothed_share = (
            f"(nvl(cell_then, 0) + {_CITY_SEASONALITY_WEIGHT} * nvl(city_then, 0) / city.total)"
            f" / (cell_total + {_CITY_SEASONALITY_WEIGHT})"
        )
        forecasts = (
            top_per_group(cell_totals, [], [desc("cell_total"), "cell_id"], cells)
            .selectExpr("*", f"explode(sequence(0L, {hours - 1}, 1)) AS hour_no")
            .select(
                "*",
                time_of_day,
                city_stats.scalar().alias("city"),
                timestamp_literal(cutoff).alias("cutoff"),
            )
            .join(city_seasonality, "time_of_day", "left")
            .join(cell_seasonality, ["cell_id", "time_of_day"], "left")
            .join(hourly_counts, ["cell_id", "hour_no"], "left")
            .selectExpr(
                "cell_id",
                f"timestamp_seconds(unix_seconds(cutoff) + hour_no * {HOUR_S}) AS hour_start",
                "nvl(pickups, 0) AS actual_pickups",
                f"cell_total / city.days * {smoothed_share} AS predicted_pickups",
                "cell_total / city.days / 24 AS baseline",
            )
        )
        return write_predictions(
            forecasts, "actual_pickups", "predicted_pickups", output
        )
