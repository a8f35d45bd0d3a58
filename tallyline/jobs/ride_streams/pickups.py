"""Streaming jobs that match a ride's pickup (its first START event) with its fare or END event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from tallyline.functions.times import add_seconds, seconds_between
from tallyline.jobs import job
from tallyline.operators.taxi import (
    FEED_DELAY_S,
    MAX_TRIP_DURATION_S,
    with_time_and_point,
)
from tallyline.plans.lineage import cached
from tallyline.sinks.tables import AppendTable, KeyedTable
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES
from tallyline.streaming.pairing import on_paired_or_timed_out
from tallyline.streaming.run import StreamRun

_ENRICHED_PICKUP_SCHEMA = (
    "ride_id bigint, start_time timestamp, taxi_id bigint, passenger_cnt smallint, "
    "matched boolean, payment_type string, tip float, total_fare float"
)
_ALERT_SCHEMA = "ride_id bigint, taxi_id bigint, start_time timestamp, deadline timestamp, reason string"


@job(events=RIDE_EVENTS, fares=RIDE_FARES)
def attach_fares(
    events: DataFrame,
    fares: DataFrame,
    run: StreamRun,
    *,
    tolerance_s: int = 100,
    delay_s: int = FEED_DELAY_S,
) -> AppendTable:
    """Append each pickup once to the ``pickups`` table, enriched with the ride's first fare if it matches.

    A fare matches if its start time is within ``tolerance_s`` of the pickup's. A pickup is emitted
    unmatched once the fare stream's event time is ``delay_s`` past that range, so it stays pending while
    the fare stream is stalled. If the fare arrives later, the corrected row is appended to ``late_fares``.
    """
    table = run.append_table("pickups", _ENRICHED_PICKUP_SCHEMA)
    late_table = run.append_table("late_fares", _ENRICHED_PICKUP_SCHEMA)

    def write_batch(pairs: DataFrame, batch_id: int) -> None:
        within_tolerance = (
            F.abs(seconds_between("opener.start_time", "closer.start_time"))
            <= tolerance_s
        )
        enriched = pairs.withColumn("fare", when(within_tolerance, col("closer")))
        fare_exprs = (
            "fare IS NOT NULL AS matched",
            "fare.payment_type",
            "fare.tip",
            "fare.total_fare",
        )
        with cached(
            enriched.selectExpr("is_correction", "ride_id", "opener.*", *fare_exprs)
        ) as pickups:
            table.append(pickups.where("NOT is_correction"), batch_id)
            late_table.append(pickups.where("is_correction"), batch_id)

    on_paired_or_timed_out(
        run,
        events.where("is_start").unionByName(fares, allowMissingColumns=True),
        write_batch,
        key="ride_id",
        time=expr("if(is_start, NULL, start_time)"),
        opener=expr("if(is_start, struct(start_time, taxi_id, passenger_cnt), NULL)"),
        closer=expr(
            "if(is_start, NULL, struct(start_time, payment_type, tip, total_fare))"
        ),
        deadline=add_seconds("opener.start_time", tolerance_s),
        delay_s=delay_s,
    )
    return table


@job(events=RIDE_EVENTS)
def keep_overdue_alerts(
    events: DataFrame,
    run: StreamRun,
    *,
    longest_s: int = MAX_TRIP_DURATION_S,
    delay_s: int = FEED_DELAY_S,
) -> KeyedTable:
    """Maintain one row in the ``alerts`` table per ride that has not ended within ``longest_s`` of its pickup.

    The reason is ``no_end`` once the stream's event time passes the deadline. An END event that arrives
    later updates it to ``too_long``, or deletes the alert if the ride ended on time.
    """
    alerts_table = run.keyed_table(
        "alerts", _ALERT_SCHEMA, ["ride_id"], keep=col("reason").isNotNull()
    )
    deadline = add_seconds("opener.start_time", longest_s)
    reason = when(isnull("closer"), "no_end").when(
        col("closer.end_time") > deadline, "too_long"
    )

    def write_batch(pairs: DataFrame, batch_id: int) -> None:
        classified_rides = pairs.select(
            "*", "opener.*", deadline.alias("deadline"), reason.alias("reason")
        )
        alerts_table.upsert(
            classified_rides.where("reason IS NOT NULL OR is_correction"), batch_id
        )

    on_paired_or_timed_out(
        run,
        with_time_and_point(events),
        write_batch,
        key="ride_id",
        time="event_time",
        opener=expr("if(is_start, struct(taxi_id, start_time), NULL)"),
        closer=expr("if(is_start, NULL, struct(end_time))"),
        deadline=deadline,
        delay_s=delay_s,
    )
    return alerts_table
