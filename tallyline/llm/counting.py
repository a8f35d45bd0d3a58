"""Count keys, such as hashed words or n-grams, across a corpus, and sum per-key values for each document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, monotonically_increasing_id

from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import slices, text_columns, sanitised_text
from tallyline.plans.lineage import ScratchSpace

# Extracts the keys of each text in a slice, as integers of up to 64 bits, in one or more chunks.
KeyExtractor = Callable[[pa.Array], Iterable[Ragged]]

_MAX_PENDING_COUNTS = 1_000_000


def count_keys(docs: DataFrame, group: Column, extract_keys: KeyExtractor) -> DataFrame:
    """Return partial counts (``group``, ``key``, ``count``) that sum to each key's occurrences in each group's texts.

    Each batch of texts is pre-aggregated map-side. Rows with a null group are skipped.
    """
    texts_df = docs.select(group.alias("group"), sanitised_text()).where(
        "group IS NOT NULL"
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["group"].unique():
                for keys, counts in _iter_key_counts(
                    batch["text"].filter(pc.equal(batch["group"], name)), extract_keys
                ):
                    yield pa.record_batch(
                        [pa.repeat(name, len(keys)), keys, counts],
                        ["group", "key", "count"],
                    )

    return texts_df.mapInArrow(
        count_partition, f"group {texts_df.dtypes[0][1]}, key bigint, count bigint"
    )


def _iter_key_counts(
    texts: pa.Array, extract_keys: KeyExtractor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pending: list[pa.StructArray] = []
    for keys in chain.from_iterable(map(extract_keys, slices(texts))):
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield _merge_counts(pending)
            pending = []
        pending.append(pc.value_counts(keys.values.astype(np.int64)))
    yield _merge_counts(pending)


def _merge_counts(
    partial_counts: Sequence[pa.StructArray],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (
        column.to_numpy() for column in pa.concat_arrays(partial_counts).flatten()
    )
    indices, unique_keys = pd.factorize(keys)
    return unique_keys, np.bincount(indices, counts).astype(np.int64)


@dataclass(frozen=True)
class KeyValues:
    """A materialised lookup table with one row per corpus ``key``, holding its ``occurrences`` and ``values``."""

    keys_of: KeyExtractor
    rows: DataFrame
    values: Sequence[str]

    def commonest(self, max_keys: int) -> pa.Table:
        """Return the most frequent keys, using the lowest power-of-two threshold that keeps at most ``max_keys``."""
        bucketed = self.rows.withColumn("octave", length(F.bin("occurrences")))
        total_keys, cutoff_bucket = 0, 0
        for bucket, key_count in sorted(
            bucketed.groupBy("octave").count().collect(), reverse=True
        ):
            total_keys += key_count
            if total_keys > max_keys:
                cutoff_bucket = bucket
                break
        return (
            bucketed.where(col("octave") > cutoff_bucket)
            .select("key", *self.values)
            .toArrow()
        )


def sum_values(
    docs: DataFrame,
    tables: Sequence[KeyValues],
    max_shared_keys: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each row's ``doc_id`` with every value column in ``tables`` summed over the keys in its text.

    Up to ``max_shared_keys`` of a table's most frequent keys are sent to every task for map-side lookup. Only the
    remaining occurrences are shuffled, so the join is small and has no hot keys, regardless of table size.
    """
    columns = {"row": monotonically_increasing_id()}
    for i, table in enumerate(tables):
        columns |= _sum_frequent_key_values(table, max_shared_keys, f"rare_{i}")
    partial_sums = scratch.materialize(
        docs.withColumns(columns).select("doc_id", *columns)
    )

    value_cols = [name for table in tables for name in table.values]
    contributions = partial_sums.select("row", "doc_id", *value_cols)
    for i, table in enumerate(tables):
        rare_values = partial_sums.select(
            "row", explode(f"rare_{i}").alias("key")
        ).join(table.rows, "key")
        contributions = contributions.unionByName(
            rare_values.select("row", *table.values), allowMissingColumns=True
        )
    sum_exprs = (F.sum(name).alias(name) for name in value_cols)
    return (
        contributions.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
        .drop("row")
    )


def _sum_frequent_key_values(
    table: KeyValues, max_keys: int, rare_col: str
) -> dict[str, Column]:
    frequent = table.commonest(max_keys)
    extract_keys = table.keys_of
    key_index = pd.Index(frequent["key"].to_numpy())
    # Missing keys get index -1, which selects the appended zero.
    columns = [np.append(frequent[name].to_numpy(), 0.0) for name in table.values]

    def sum_batch(texts: pa.Array) -> list:
        sums = np.zeros((len(columns), len(texts)))
        rare_keys = []
        for keys in extract_keys(texts):
            keys = keys.with_values(keys.values.astype(np.int64))
            indices = key_index.get_indexer(keys.values)
            sums += [keys.with_values(column[indices]).sums() for column in columns]
            rare_keys.append(keys.where(indices < 0))
        return [*sums, Ragged.joined(rare_keys).to_arrow()]

    return text_columns(
        ", ".join(
            [*(f"{name} double" for name in table.values), f"{rare_col} array<bigint>"]
        ),
        sum_batch,
    )
