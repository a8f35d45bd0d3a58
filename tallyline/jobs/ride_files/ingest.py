"""Jobs that ingest raw ride and fare lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, ifnull, lit

from tallyline.jobs import job
from tallyline.operators.ordered import with_running_aggregates
from tallyline.plans.lineage import ScratchSpace
from tallyline.plans.partitioning import row_index_in_partition
from tallyline.sinks.tables import AppendTable, KeyedTable
from tallyline.sources.records import FARE_FORMAT, RIDE_FORMAT, RecordFormat
from tallyline.sources.tables import FARE_LINES, RIDE_LINES
from tallyline.sources.text import TEXT_FILES
from tallyline.streaming.firsts import first_record_per_kind
from tallyline.streaming.loading import LoadedRecords, load_records
from tallyline.streaming.run import StreamRun

_EVENT_COLUMNS = (
    "seq",
    "ride_id",
    "is_start",
    "start_time",
    "end_time",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
    "passenger_cnt",
    "taxi_id",
    "driver_id",
    "event_time",
)


@job(files=TEXT_FILES)
def archive_lines(files: DataFrame, run: StreamRun) -> AppendTable:
    """Append lines from incoming text files to the ``lines`` table, with a sequence number in ``seq``.

    This produces the input tables for the audit and load jobs. Files in the same batch are ordered by name.
    """
    archive = run.append_table("lines", RIDE_LINES.schema)
    progress_table = run.keyed_table("state/progress", "last_seq bigint", [])
    sort_keys = ["file_name", "file_path", "file_block_start", "place"]

    def archive_batch(lines: DataFrame, batch_id: int) -> None:
        last_seq = ifnull(progress_table.read(before=batch_id).scalar(), lit(0))
        indexed_df = lines.withColumns(
            {"place": row_index_in_partition(), "seq": lit(1)}
        )
        with ScratchSpace(run.spark) as scratch:
            numbered_df = with_running_aggregates(
                indexed_df, [], sort_keys, {"seq": F.sum}, scratch=scratch
            )
            archive.append(
                numbered_df.withColumn("seq", col("seq") + last_seq), batch_id
            )
            progress_table.replace(
                numbered_df.groupBy()
                .count()
                .withColumn("last_seq", col("count") + last_seq),
                batch_id,
            )

    run.each_batch(
        "lines",
        files.select("*", "_metadata.file_path", "_metadata.file_block_start"),
        archive_batch,
    )
    return archive


@job(lines=RIDE_LINES)
def audit_ride_files(lines: DataFrame) -> DataFrame:
    """Count valid and invalid lines per ride file, grouping invalid lines by their first validation error."""
    return _count_validation_results(lines, RIDE_FORMAT)


@job(lines=FARE_LINES)
def audit_fare_files(lines: DataFrame) -> DataFrame:
    """Count valid and invalid lines per fare file, grouping invalid lines by their first validation error."""
    return _count_validation_results(lines, FARE_FORMAT)


@job(lines=RIDE_LINES)
def load_rides(
    lines: DataFrame, run: StreamRun, *, strict: bool = False
) -> LoadedRecords:
    """Validate ride lines and load them into the ``rides`` table.

    Invalid lines are quarantined with a reason, or fail the job in strict mode.
    """
    return load_records(run, "rides", lines, RIDE_FORMAT, _EVENT_COLUMNS, strict)


@job(lines=FARE_LINES)
def load_fares(
    lines: DataFrame, run: StreamRun, *, strict: bool = False
) -> LoadedRecords:
    """Validate fare lines and load them into the ``fares`` table.

    Invalid lines are quarantined with a reason, or fail the job in strict mode.
    """
    return load_records(
        run, "fares", lines, FARE_FORMAT, ["seq", *FARE_FORMAT.names], strict
    )


@job(ride_lines=RIDE_LINES, fare_lines=FARE_LINES)
def keep_trips(
    ride_lines: DataFrame, fare_lines: DataFrame, run: StreamRun
) -> KeyedTable:
    """Upsert each ride's first END event, combined with its first fare, into the ``trips`` table.

    Lines are loaded first, with invalid ones quarantined. A START event or fare from a later file updates the
    stored trip; one that arrives early is held in state until the END event arrives.
    """
    events = load_rides(ride_lines, run).stream()
    fares = load_fares(fare_lines, run).stream()
    payload_exprs = {
        "trip": expr(
            "if(NOT is_start, struct(start_time, end_time, passenger_cnt, taxi_id, driver_id), NULL)"
        ),
        "fare": expr(
            "if(is_start IS NULL, struct(payment_type, tip, total_fare), NULL)"
        ),
    }
    records = events.unionByName(fares, allowMissingColumns=True)
    rides = first_record_per_kind(
        records, ["ride_id"], payload_exprs, expr("any(is_start IS TRUE) AS has_start")
    )
    completed_trips = rides.where("trip IS NOT NULL").select(
        "ride_id", "trip.*", "has_start", "fare.*"
    )
    table = run.keyed_table("trips", completed_trips.schema, ["ride_id"])
    run.each_batch("trips", completed_trips, table.upsert, output_mode="update")
    return table


def _count_validation_results(
    lines: DataFrame, record_format: RecordFormat
) -> DataFrame:
    parsed_df = record_format.parse(lines)
    lines_by_status = parsed_df.groupBy(
        "file_name", coalesce("reason", lit("valid")).alias("verdict")
    )
    return lines_by_status.agg(
        count("*").alias("line_count"), F.min("seq").alias("first_seq")
    )
