"""An exact overlap bound for pruning oversized near-duplicate buckets without pairwise comparisons.

Documents that share a template hash to the same bucket, even when their unique content prevents any match.
A document's overlap with another component is limited to the shingles that also occur outside its own component,
and a match requires an overlap of at least ``threshold / (1 + threshold)`` times the sum of the two set sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, floor, log, struct

from tallyline.llm.minhash import MinHash
from tallyline.llm.texts import with_text_columns
from tallyline.plans.lineage import ScratchSpace

# Set sizes are binned on a log scale with this base, so a bucket has at most about 2,000 size classes.
_SIZE_CLASS_RATIO = 1.01


def prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Drop members that provably cannot match any other ``component`` in their ``bucket``."""
    members = scratch.materialize(
        members.join(_count_shared_shingles(members, texts, minhash, scratch), "doc_id")
    )
    size_classes = members.groupBy(
        "bucket", floor(log(_SIZE_CLASS_RATIO, "n_shingles"))
    ).agg(
        struct(
            F.min("n_shingles").alias("size"), F.max("shareable").alias("shareable")
        ).alias("best")
    )
    bucket_bounds = scratch.materialize(
        size_classes.groupBy("bucket").agg(collect_list("best").alias("best"))
    )

    num, denom = minhash.threshold.as_integer_ratio()
    may_match = f"least(shareable, other.shareable) * {num + denom} >= (n_shingles + other.size) * {num}"
    candidates = members.join(bucket_bounds, "bucket").where(
        f"exists(best, other -> {may_match})"
    )
    return scratch.materialize(candidates.drop("best", "shareable"))


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Count each document's shingles that also occur in another component of ``members``."""

    def compute_shingles(batch: pa.Array) -> list:
        sets = minhash.shingle_sets(batch)
        return [sets.with_values(sets.values.view(np.int64)).to_arrow()]

    docs = (
        members.select("doc_id", "component")
        .distinct()
        .join(texts.select("doc_id", "text"), "doc_id")
    )
    sets = scratch.materialize(
        with_text_columns(docs, "shingles array<bigint>", compute_shingles).drop("text")
    )
    shingles = sets.selectExpr("doc_id", "component", "explode(shingles) AS shingle")
    shared = (
        shingles.groupBy("shingle")
        .agg(expr("min(component) < max(component) AS is_spread"))
        .where("is_spread")
    )
    shared_doc_shingles = shingles.join(
        scratch.materialize(shared), "shingle", "left_semi"
    )
    return shared_doc_shingles.groupBy("doc_id").agg(count("*").alias("shareable"))
