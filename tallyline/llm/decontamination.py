"""Detect benchmark contamination with fuzzy matching that tolerates typos and case or whitespace differences.

Texts are lowercased and whitespace is collapsed before comparison. An excerpt of the configured minimum length
is detected at any offset in a benchmark item. Short items are indexed as a single passage. Long items are split
into passages with enough overlap that every match has a qualifying substring within a single passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tallyline.llm.documents import text_version
from tallyline.llm.qgram_filter import PassageIndex, select_best_occurrences
from tallyline.llm.texts import (
    code_points,
    chunk_texts,
    collapse_whitespace,
    slices,
    sanitised_text,
    with_text_columns,
)
from tallyline.plans.lineage import lasting, workspace
from tallyline.sources.literals import literal_table

_LEAK_SCHEMA = "doc_id bigint, version bigint, item_id bigint, passage int, edits bigint, start bigint, end bigint"
_LEAK_COLUMNS = [column.split()[0] for column in _LEAK_SCHEMA.split(", ")]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and index settings for the contamination search.

    A match is any excerpt of a benchmark item with at least ``passage_chars`` characters, or an entire shorter item,
    with up to ``error_rate`` edits per character. Items shorter than the q-gram length ``q`` are ignored because
    they would match by chance. Each index holds about ``index_chars`` characters; larger benchmarks are sharded
    across several indexes, which are searched sequentially.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_chars: int = 100
    index_chars: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.q <= self.passage_chars and 0 <= self.error_rate * self.q < 1):
            raise ValueError("need 0 < q <= passage_chars and 0 <= error_rate < 1 / q")

    def cut(self, items: pa.Array) -> list:
        """Split items into overlapping passages so any excerpt of up to twice ``passage_chars`` fits within one."""
        normalised, _ = collapse_whitespace(
            code_points(pc.utf8_lower(pc.ascii_trim_whitespace(items)))
        )
        overlap = 2 * self.passage_chars
        stride = 4 * self.passage_chars

        def split_item(item: str) -> list[str]:
            return [
                item[start : start + stride + overlap]
                for start in range(0, max(len(item) - overlap, 1), stride)
            ]

        return [
            [
                (
                    split_item(item.tobytes().decode("utf-32-le"))
                    if len(item) >= self.q
                    else []
                )
                for item in normalised
            ]
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Search the full ``text`` of each row in ``docs`` and return its best match for each matching benchmark passage.

    The output columns are ``doc_id``, ``version`` (a hash of the text), ``item_id``, ``passage`` (zero-based),
    ``edits``, and ``start`` and ``end`` (a half-open range of code points in the text). The best match is the one
    whose edit count is furthest below the error rate times its length; ties go to the first match.
    Null or empty texts and empty benchmarks produce no matches. Benchmark items are deduplicated, null ids are
    preserved, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("bigint"), text_version().alias("version"), sanitised_text()
    )
    items = with_text_columns(benchmark, "passages array<string>", config.cut)
    passages = items.selectExpr(
        "bigint(item_id) AS item_id", "posexplode(passages) AS (passage, text)"
    )
    with workspace(spark) as scratch:
        passages = scratch.materialize(passages.distinct())
        n_shards = math.ceil(
            (passages.agg(F.sum(length("text"))).first()[0] or 0) / config.index_chars
        )
        shards = (
            passages.where(f"pmod(xxhash64(*), {n_shards}) = {i}").toArrow()
            for i in range(n_shards)
        )
        shard_leaks = [
            lasting(_search_passages(shard, texts, config))
            for shard in shards
            if len(shard)
        ]
    return reduce(DataFrame.union, shard_leaks, literal_table(spark, [], _LEAK_SCHEMA))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config).select("doc_id", "version").distinct()
    return docs.join(
        leaks,
        docs["doc_id"].eqNullSafe(leaks["doc_id"])
        & (text_version() == leaks["version"]),
        "anti",
    )


def locate_passages(index: PassageIndex, texts: pa.Array) -> np.ndarray:
    """Match normalised texts as ``PassageIndex.find`` does, mapping offsets back to the original texts."""
    matches = []
    chunk_offsets = np.zeros(len(texts), np.int64)
    for chunk, extended_chunk in zip(
        chunk_texts(texts), chunk_texts(texts, more_words=index.longest_occurrence)
    ):
        chars = code_points(pc.utf8_lower(extended_chunk))
        normalised, offset_map = collapse_whitespace(chars)
        rows, passages, costs, starts, *other_columns, ends, edits = index.occurrences(
            normalised
        ).T
        shift = (chunk_offsets - chars.offsets[:-1])[rows]
        first, last = (
            offset_map[normalised.offsets[rows] + position] + shift
            for position in (starts, ends - 1)
        )
        matches.append(
            np.column_stack(
                [rows, passages, costs, first, *other_columns, last + 1, edits]
            )
        )
        chunk_offsets += pc.utf8_length(chunk).to_numpy()
    return select_best_occurrences(matches)


def _search_passages(
    passages: pa.Table, texts: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chars = code_points(passages["text"].combine_chunks())
        index = PassageIndex(chars, config.q, config.error_rate, config.passage_chars)
        for batch in batches:
            row_offset = 0
            for text_slice in slices(batch["text"]):
                rows, passage_indices, *match_cols = locate_passages(
                    index, text_slice
                ).T
                doc_keys = batch.select(["doc_id", "version"]).take(rows + row_offset)
                passage_keys = passages.select(["item_id", "passage"]).take(
                    passage_indices
                )
                yield from pa.table(
                    [*doc_keys.columns, *passage_keys.columns, *match_cols],
                    _LEAK_COLUMNS,
                ).to_batches()
                row_offset += len(text_slice)

    return texts.mapInArrow(search_partition, _LEAK_SCHEMA)
