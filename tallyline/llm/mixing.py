"""Mix sources to target weights using the cube method (Deville and Tillé, "Efficient Balanced Sampling", 2004).

A source with a sampling rate of 1.4 contributes one copy of each document, plus a second with probability 0.4.
The *flight phase* moves these inclusion probabilities to 0 or 1 by a random walk that preserves the source's
expected word and document counts. It leaves at most two undecided documents per block, which are regrouped and
processed again until one block per source remains. That block's ten longest documents are excluded from the final
flight phase so the *landing phase*, which tries all roundings of the remaining twelve, can offset rounding errors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, pmod, xxhash64

from tallyline.llm.documents import with_document
from tallyline.llm.texts import sanitised_text, with_text_columns, word_counts
from tallyline.operators.keyed import first_per_key
from tallyline.operators.ordered import repeat_rows
from tallyline.plans.lineage import ScratchSpace, lasting, workspace
from tallyline.plans.side_data import collect_side_table
from tallyline.sources.literals import literal_table

Source = str | None

# Balancing constraints: word count and document count. The flight phase can leave one undecided document for each.
_NUM_CONSTRAINTS = 2
_LANDING_PHASE_RESERVE = 10
_DECISION_TOLERANCE = 1e-9


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate ``share`` times the total word count by weight, redistributing any excess over ``max_repeats``."""
    if share < 0 or max_repeats < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "the share and the weights cannot be negative, and max_repeats is at least 1"
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(share) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            words_left * active_weights[source] / weight_left,
            Fraction(max_repeats * sizes[source]),
        )
        words_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    block_size: int = 2_048,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``source``, ``size`` in words, ``copies``, ``source_size`` and ``target``.

    Each source's sampled word count differs from its target by at most half the length of its longest document,
    and its document count differs from the expected count by less than two. The plan is deterministic for the same
    rows and seed, regardless of partitioning. Null texts have zero words, null is a valid source, and sources with
    no weight or no words are not sampled. Rows with a null id are dropped. Ids are deduplicated by keeping the row
    with the lowest ``version``, a hash of text and source. Other columns are ignored.
    """
    if block_size <= 2 * _NUM_CONSTRAINTS:
        raise ValueError(f"a block needs more than {2 * _NUM_CONSTRAINTS} documents")
    spark = docs.sparkSession
    with workspace(spark) as scratch:
        sizes = with_text_columns(
            docs, "size bigint", lambda texts: [word_counts(texts)]
        )
        sizes = sizes.where("doc_id IS NOT NULL").select(
            "doc_id", "source", "size", _version_hash().alias("version")
        )
        sizes = scratch.materialize(first_per_key(sizes, ["doc_id"], ["version"]))

        totals = collect_side_table(
            sizes.groupBy("source").agg(
                count("*").alias("rows"), F.sum("size").alias("size")
            )
        )
        targets = compute_source_targets(
            {source: size for source, _, size in totals}, weights, share, max_repeats
        )
        rates = [
            (
                *total,
                float(targets[total[0]]),
                float(targets[total[0]] / max(total[2], 1)),
            )
            for total in totals
        ]
        rates = literal_table(
            spark,
            rates,
            "of string, flying bigint, source_size bigint, target double, rate double",
        )
        doc_rates = sizes.join(broadcast(rates), expr("source <=> of")).withColumn(
            "chance", col("rate") % 1
        )

        rounded = _round_probabilities(
            doc_rates,
            max((n for _, n, _ in totals), default=0),
            block_size,
            seed,
            scratch,
        )
        columns = (
            "doc_id",
            "source",
            "size",
            "int(floor(rate) + chance) AS copies",
            "source_size",
            "target",
        )
        return lasting(rounded.selectExpr(*columns, "version"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return as many copies of each document as ``plan_mix`` assigns, preserving all columns."""
    plan = (
        plan_mix(docs, weights, share, max_repeats, seed)
        .where("copies > 0")
        .select("doc_id", "version", "copies")
    )
    return repeat_rows(with_document(plan, docs, _version_hash()), "copies").select(
        "document.*"
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two probabilities, preserving their sum, size-weighted sum and individual expectations."""
    probs = probs.copy()
    while len(undecided := np.flatnonzero(probs % 1)) > _NUM_CONSTRAINTS:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        # The cross product of the two constraints spans their null space, unless the three sizes are equal.
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(len(triples)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _DECISION_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def land(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few undecided probabilities to minimise word count error, keeping document count error below two."""
    undecided = np.flatnonzero(probs % 1)
    roundings = np.array(list(itertools.product((0.0, 1.0), repeat=len(undecided))))
    deltas = roundings - probs[undecided]
    doc_err = np.abs(deltas.sum(axis=1))
    word_err = np.abs(deltas @ sizes[undecided])
    rounded = probs.copy()
    rounded[undecided] = roundings[
        np.lexsort(
            (doc_err, word_err, doc_err > _NUM_CONSTRAINTS - _DECISION_TOLERANCE)
        )[0]
    ]
    return rounded


def _version_hash() -> Column:
    return xxhash64(sanitised_text(), "source")


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )


def _round_probabilities(
    df: DataFrame, max_undecided: int, block_size: int, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Round every ``chance`` to 0 or 1. ``flying`` is an upper bound on the undecided documents in the row's source."""

    def round_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
        sizes = block["size"].to_numpy()
        undecided_bound = block["flying"][0].as_py()
        rng = np.random.default_rng(
            [
                value % 2**64
                for value in (seed, undecided_bound, block["doc_id"][0].as_py())
            ]
        )
        probs = block["chance"].to_numpy()
        is_final_pass = undecided_bound <= block_size
        n_reserved = _LANDING_PHASE_RESERVE if is_final_pass else 0
        probs = np.append(
            probs[:n_reserved],
            run_flight_phase(probs[n_reserved:], sizes[n_reserved:], rng),
        )
        probs = land(probs, sizes) if is_final_pass else probs
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    n_blocks = ceil(col("flying") / block_size)
    rounded_dfs = []
    while True:
        df = df.withColumn(
            "block", pmod(xxhash64("doc_id", "flying", lit(seed)), n_blocks)
        )
        df = df.groupBy("source", "block").applyInArrow(round_block, df.schema)
        if max_undecided <= block_size:
            return reduce(DataFrame.union, rounded_dfs, df)
        df = scratch.materialize(df)
        rounded_dfs.append(df.where("chance % 1 = 0"))
        df = df.where("chance % 1 > 0").withColumn(
            "flying", n_blocks * _NUM_CONSTRAINTS
        )
        max_undecided = math.ceil(max_undecided / block_size) * _NUM_CONSTRAINTS
