"""Streaming fare jobs. Fares are deduplicated by ride, keeping the first to arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from tallyline.functions.numbers import sum_cents, finite_or_zero
from tallyline.functions.times import HOUR_S
from tallyline.jobs import job
from tallyline.operators.ranking import validate_top_n, top_per_group
from tallyline.operators.taxi import FEED_DELAY_S
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import RIDE_FARES
from tallyline.streaming.firsts import on_first_arrivals
from tallyline.streaming.run import StreamRun, validate_delay
from tallyline.streaming.totals import on_running_totals
from tallyline.streaming.windows import on_tumbling_windows


@job(fares=RIDE_FARES)
def first_fares(fares: DataFrame, run: StreamRun) -> AppendTable:
    """Deduplicate fares by ride, appending each ride's first fare to the ``first_fares`` table."""
    table = run.append_table("first_fares", fares.schema)
    on_first_arrivals(run, "first_fares", fares, ["ride_id"], table.append)
    return table


@job(fares=RIDE_FARES)
def top_tip_earners(
    fares: DataFrame,
    run: StreamRun,
    *,
    window_s: int = HOUR_S,
    size: int = 3,
    delay_s: int = FEED_DELAY_S,
) -> AppendTable:
    """Append each window's top drivers by total tips to the ``leaderboard`` table, breaking ties by driver ID."""
    validate_top_n(size)
    validate_delay(delay_s)
    table = run.append_table(
        "leaderboard",
        "window_start timestamp, place int, driver_id bigint, tip_cents bigint, fares bigint",
    )

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        table.append(
            top_per_group(
                totals, ["window_start"], [desc("tip_cents"), "driver_id"], size
            ),
            batch_id,
        )

    deduplicated_fares = first_fares(
        fares.select("seq", "ride_id", "driver_id", "start_time", "tip"), run
    )
    on_tumbling_windows(
        run,
        deduplicated_fares.stream().where("driver_id IS NOT NULL"),
        write_batch,
        time="start_time",
        length_s=window_s,
        delay_s=delay_s,
        keys=["driver_id"],
        aggregates=[
            sum_cents(finite_or_zero("tip")).alias("tip_cents"),
            count("*").alias("fares"),
        ],
    )
    return table


@job(fares=RIDE_FARES)
def running_takings(fares: DataFrame, run: StreamRun) -> AppendTable:
    """For each fare, append the taxi's running fare count and revenue to the ``takings`` table."""
    table = run.append_table(
        "takings",
        "seq bigint, taxi_id bigint, running_fares bigint, running_total double",
    )
    increments = (
        lit(1).alias("running_fares"),
        finite_or_zero("total_fare").alias("running_total"),
    )
    amounts = fares.select("seq", "ride_id", "taxi_id", *increments)
    agg_funcs = {"running_fares": F.sum, "running_total": F.sum}
    on_running_totals(
        run,
        amounts,
        table.append,
        keys=["taxi_id"],
        folds=agg_funcs,
        once_per=["ride_id"],
    )
    return table
