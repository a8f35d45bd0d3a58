"""Running aggregates maintained across micro-batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyline.operators.keyed import AggregateFn, aggregate_per_key
from tallyline.operators.ordered import with_running_aggregates
from tallyline.plans.lineage import ScratchSpace, cached
from tallyline.streaming.firsts import on_first_arrivals
from tallyline.streaming.run import BatchHandler, StreamRun


def on_running_totals(
    run: StreamRun,
    records: DataFrame,
    handler: BatchHandler,
    *,
    keys: Sequence[str],
    folds: Mapping[str, AggregateFn],
    once_per: Sequence[str] = (),
    stage: str = "totals",
) -> None:
    """Emit each record with per-key running aggregates of the ``folds`` columns, ordered by ``seq``.

    Spark's per-key stateful operators would send all of a hot key's rows in a micro-batch to one task.
    Instead, totals are stored in a table and added to each batch as a seed row that sorts first for its key.
    If ``once_per`` is set, records are deduplicated on those columns, keeping the first.
    """
    totals_table = run.keyed_table(
        f"state/{stage}", aggregate_per_key(records, keys, folds).schema, keys
    )

    def update_totals(df: DataFrame, batch_id: int) -> None:
        with cached(df), cached(
            totals_table.lookup(df, before=batch_id)
        ) as previous, ScratchSpace(run.spark) as scratch:
            seeded = df.unionByName(previous, allowMissingColumns=True)
            handler(
                with_running_aggregates(
                    seeded, keys, ["seq"], folds, scratch=scratch
                ).where("seq IS NOT NULL"),
                batch_id,
            )
            totals_table.upsert(aggregate_per_key(seeded, keys, folds), batch_id)

    if once_per:
        on_first_arrivals(run, stage, records, once_per, update_totals)
    else:
        run.each_batch(stage, records, update_totals)
