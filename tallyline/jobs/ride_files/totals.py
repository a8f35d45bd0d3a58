"""Event-time window aggregations over directories of incoming gzipped ride and fare files.

Lines are first loaded into a narrow typed table, so each file is decompressed and parsed only once
for both the aggregates and the quarantine. Gzip is not splittable and file sizes are skewed,
so ``rebalance`` repartitions the lines before the much more expensive parsing step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyline.jobs import job
from tallyline.operators.taxi import FEED_DELAY_S
from tallyline.plans.partitioning import repartition_for_parallelism
from tallyline.sinks.tables import AppendTable
from tallyline.sources.records import FARE_FORMAT, RIDE_FORMAT
from tallyline.sources.text import TEXT_FILES
from tallyline.streaming.loading import load_records
from tallyline.streaming.run import StreamRun, validate_delay
from tallyline.streaming.windows import on_tumbling_windows


@job(files=TEXT_FILES)
def count_ride_events(
    files: DataFrame,
    run: StreamRun,
    *,
    window_s: int = 10,
    delay_s: int = FEED_DELAY_S,
    strict: bool = False,
    rebalance: bool = True,
) -> AppendTable:
    """Append each window's final count of START and END events to the ``counts`` table.

    Invalid lines are quarantined with a reason, or fail the job in strict mode.
    """
    validate_delay(delay_s)
    lines = repartition_for_parallelism(files) if rebalance else files
    events = load_records(
        run, "rides", lines, RIDE_FORMAT, ["file_name", "ride_id", "event_time"], strict
    ).stream()
    counts = run.append_table(
        "counts", "window_start timestamp, window_end timestamp, events bigint"
    )
    on_tumbling_windows(
        run,
        events,
        counts.append,
        time="event_time",
        length_s=window_s,
        delay_s=delay_s,
        aggregates=[count("*").alias("events")],
    )
    return counts


@job(files=TEXT_FILES)
def total_fare_revenue(
    files: DataFrame,
    run: StreamRun,
    *,
    window_s: int = 60,
    delay_s: int = FEED_DELAY_S,
    strict: bool = False,
    rebalance: bool = True,
) -> AppendTable:
    """Append each window's final fare count, tips and revenue per payment type to the ``revenue`` table.

    Invalid lines are quarantined with a reason, or fail the job in strict mode.
    """
    validate_delay(delay_s)
    lines = repartition_for_parallelism(files) if rebalance else files
    columns = [
        "file_name",
        "ride_id",
        "start_time",
        "payment_type",
        "tip",
        "total_fare",
    ]
    fares = load_records(run, "fares", lines, FARE_FORMAT, columns, strict).stream()
    revenue = run.append_table(
        "revenue",
        "window_start timestamp, payment_type string, fares bigint, tips double, revenue double",
    )
    on_tumbling_windows(
        run,
        fares,
        revenue.append,
        time="start_time",
        length_s=window_s,
        delay_s=delay_s,
        keys=["payment_type"],
        aggregates=[
            count("*").alias("fares"),
            F.sum("tip").alias("tips"),
            F.sum("total_fare").alias("revenue"),
        ],
    )
    return revenue
