"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method", 1995).

A byte is encoded as eight binary decisions. Each decision has its own tree, whose nodes are the contexts of 0 to
``depth`` preceding bytes. A node mixes its own Krichevsky-Trofimov (KT) estimate with its child's estimate, weighted
by the likelihood of the training text under each. This averages over all prunings of the tree at once.

A *gram* is a byte n-gram packed into an integer: the current byte in the lowest eight bits, then the preceding bytes,
most recent first. A node's key is its context, followed by a sentinel 1 bit and the byte's already encoded bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, shiftright, xxhash64

from tallyline.llm.ragged import Ragged, concat_ranges
from tallyline.plans.partitioning import shuffle_partitions, repartition_for_parallelism

# This byte never occurs in UTF-8. It marks the end of a text and pads the initial context.
END = 0xFF

# Subtrees rooted at this depth are independent. Above it, the trees have at most 257 * 255 nodes in total.
_SPLIT_DEPTH = 2
# A subtree has at most 256 ** (depth - 1) grams, which must fit in a single task's memory.
DEPTHS = range(_SPLIT_DEPTH, 5)
_GRAMS_PER_GROUP = 200_000
_GRAMS_PER_INSTALMENT = 256 * 1024


def iter_byte_grams(texts: Ragged, depth: int) -> Iterator[Ragged]:
    """Yield one gram per byte of each text, plus one for its end marker. Long texts span multiple chunks."""
    padded = texts.padded(END, 7, 1)
    mask = np.uint64(_key_mask(depth))
    byte_windows = np.ndarray(
        len(padded.values) - 7, ">u8", padded.values, strides=(1,)
    )
    for chunk_start in range(0, texts.lengths().max() + 1, _GRAMS_PER_INSTALMENT):
        counts = np.clip(texts.lengths() + 1 - chunk_start, 0, _GRAMS_PER_INSTALMENT)
        yield Ragged.of_lengths(
            byte_windows[concat_ranges(padded.offsets[:-1] + chunk_start, counts)]
            & mask,
            counts,
        )


def with_code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of materialised grams with ``key``, ``occurrences`` and ``training`` counts.

    The first pass aggregates totals from each group of subtrees to weight the top levels of the trees. The second
    pass uses those weights to compute the code lengths within each group.
    """

    def compute_totals(group: pa.Table) -> pa.Table:
        top_levels = [
            level.parents()[0] for _, level, _ in _propagate_to_roots(group, depth)
        ]
        names = ("keys", "zeros", "ones", "log_children")
        return pa.table(
            {
                name: np.concatenate([getattr(top, name) for top in top_levels])
                for name in names
            }
        )

    def compute_code_lengths(group: pa.Table) -> pa.Table:
        bits = np.zeros(len(group))
        for (nodes, outcomes), _, probability in _propagate_to_roots(group, depth):
            indices = top_indices[nodes & _key_mask(top.depth)]
            bits -= np.log2(
                root.mix(
                    root_indices[indices],
                    outcomes,
                    top.mix(indices, outcomes, probability),
                )
            )
        return group.select(["key", "occurrences"]).append_column(
            "bits", pa.array(bits)
        )

    group_count = max(
        math.ceil(grams.count() / _GRAMS_PER_GROUP), shuffle_partitions(grams)
    )
    subtree_id = shiftright(col("key").bitwiseAND(_key_mask(_SPLIT_DEPTH)), 8)
    groups = repartition_for_parallelism(
        grams.withColumn("group", pmod(xxhash64(subtree_id), group_count)), "group"
    ).groupBy("group")

    partial_totals = groups.applyInArrow(
        compute_totals, "keys bigint, zeros double, ones double, log_children double"
    )
    totals = (
        partial_totals.groupBy("keys")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("keys")
    )
    top = _TreeLevel(
        _SPLIT_DEPTH - 1, *(column.to_numpy() for column in totals.columns)
    )
    root, root_indices = top.parents()
    top_indices = np.searchsorted(top.keys, np.arange(_key_mask(top.depth) + 1))
    return groups.applyInArrow(
        compute_code_lengths, "key bigint, occurrences bigint, bits double"
    )


@dataclass
class _TreeLevel:
    """The nodes at one depth, with their training counts and the log of their children's weighted probabilities."""

    depth: int
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None = None

    def __post_init__(self) -> None:
        log_kt = (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - _log_gamma(self.zeros + self.ones + 1)
        )
        log_kt -= math.log(math.pi)
        if self.log_children is None:
            self.log_weighted, self.own_share = log_kt, np.ones(len(log_kt))
        else:
            log_sum = np.logaddexp(log_kt, self.log_children)
            self.log_weighted, self.own_share = log_sum - math.log(2), np.exp(
                log_kt - log_sum
            )

    @classmethod
    def gather(
        cls, depth: int, keys: np.ndarray, *columns: np.ndarray
    ) -> tuple[_TreeLevel, np.ndarray]:
        """Sum ``columns`` by key truncated to ``depth``. Return the resulting level and each key's index in it."""
        indices, unique_keys = pd.factorize(keys & _key_mask(depth))
        return (
            cls(
                depth,
                unique_keys,
                *(np.bincount(indices, column) for column in columns),
            ),
            indices,
        )

    def parents(self) -> tuple[_TreeLevel, np.ndarray]:
        return self.gather(
            self.depth - 1, self.keys, self.zeros, self.ones, self.log_weighted
        )

    def mix(
        self,
        indices: np.ndarray,
        outcomes: np.ndarray,
        child_probability: np.ndarray | float,
    ) -> np.ndarray:
        """Return each outcome's probability as a weighted mix of its node's KT estimate and ``child_probability``."""
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.own_share[indices]
        return (
            weight * (np.where(outcomes, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probability
        )


def _propagate_to_roots(
    group: pa.Table, depth: int
) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], _TreeLevel, np.ndarray]]:
    """Yield the grams' nodes and outcomes, the subtree roots and their predictions for each of the eight bits."""
    group_grams = group["key"].to_numpy()
    counts = group["training"].to_numpy()
    contexts = group_grams & ~0xFF
    prefixed_bytes = group_grams & 0xFF | 0x100
    for remaining_bits in range(8, 0, -1):
        nodes = contexts | prefixed_bytes >> remaining_bits
        outcomes = prefixed_bytes >> (remaining_bits - 1) & 1
        level, indices = _TreeLevel.gather(
            depth, nodes, counts * (1 - outcomes), counts * outcomes
        )
        probability = level.mix(indices, outcomes, 0.0)
        while level.depth > _SPLIT_DEPTH:
            level, parent_indices = level.parents()
            indices = parent_indices[indices]
            probability = level.mix(indices, outcomes, probability)
        yield (nodes, outcomes), level, probability


def _key_mask(depth: int) -> int:
    return 256 ** (depth + 1) - 1


def _log_gamma(values: np.ndarray) -> np.ndarray:
    indices, unique_values = pd.factorize(values)
    return np.fromiter(map(math.lgamma, unique_values), np.float64)[indices]
