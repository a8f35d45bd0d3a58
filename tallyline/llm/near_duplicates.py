"""Near-duplicate document clustering using MinHash with sequential Bayesian verification.

Candidate pairs are never materialized as rows. Documents are compared in groups of bounded size called *tiles*,
and each tile emits only edges that merge two components. Tiles are filtered on signatures first, so text is
shuffled to a tile only for the documents that pass.

1. Deduplicate documents with identical shingle sets.
2. Group documents that share an LSH bucket by their *leader*, the smallest id in any of their buckets. Large
   groups are hash-partitioned into tiles with two different salts, so close copies merge at linear cost.
3. Split each bucket that may still contain an untested cross-component pair into blocks, and compare the blocks
   pairwise. Comparisons within the bucket's largest component are skipped, and oversized buckets are first
   pruned of members that provably have no match in them. No candidate pair is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, expr, posexplode

from tallyline.llm.documents import text_version, with_document
from tallyline.llm.minhash import SKETCH_SCHEMA, MinHash
from tallyline.llm.overlap_bound import prune_unmatchable_members
from tallyline.llm.ragged import Ragged
from tallyline.llm.texts import slices, sanitised_text, with_text_columns
from tallyline.operators.graphs import connected_components
from tallyline.operators.keyed import first_per_key
from tallyline.plans.lineage import ScratchSpace, lasting, workspace

# Each document uses one slot in a block, plus one for every this many shingles.
_SHINGLES_PER_SLOT = 1_000

# A tile assignment. A document is compared with the opposite side of its tile, or the whole tile if side is null.
_TILE_MEMBER_COLUMNS = ("tile", "side", "band", "doc_id", "component")


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None = None, block_size: int = 1_000
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id``, ``kept`` flag and ``version``.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest id in the
    connected component, and ``kept`` marks that document. Every edge is verified on the full shingle sets of the
    complete texts. Texts that are null or have no words match nothing. Rows with a null id are dropped, and rows
    are deduplicated by id, keeping the smallest ``version`` (a hash of the text). Other columns are ignored.

    A block holds about ``block_size`` short documents, or fewer long ones. Its size does not affect the result.
    """
    minhash = minhash or MinHash()
    texts = docs.select("doc_id", sanitised_text()).where("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as scratch:
        sketches = with_text_columns(texts, SKETCH_SCHEMA, minhash.sketch).withColumn(
            "version", text_version()
        )
        sketches = scratch.materialize(
            first_per_key(sketches.drop("text"), ["doc_id"], ["version"])
        )
        deduped = first_per_key(
            sketches.where("n_shingles > 0"),
            ["set_digest", "n_shingles", "signature"],
            ["doc_id"],
        )
        deduped = scratch.materialize(deduped)

        components = _LinkSearch(
            deduped, texts, minhash, block_size, scratch
        ).components()
        labels = _with_component(
            deduped.select("set_digest", "doc_id"), components
        ).drop("doc_id")
        groups = sketches.join(labels, "set_digest", "left").withColumn(
            "component", coalesce("component", "doc_id")
        )
        columns = (
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id = component AS kept",
            "version",
        )
        return lasting(groups.selectExpr(*columns))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return the row that ``near_duplicate_groups`` keeps for each group, with all its original columns."""
    representatives = (
        near_duplicate_groups(docs, minhash).where("kept").select("doc_id", "version")
    )
    return with_document(representatives, docs, text_version()).select("document.*")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


class _LinkSearch:
    """Finds near-duplicate edges among documents with distinct shingle sets."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        minhash: MinHash,
        block_size: int,
        scratch: ScratchSpace,
    ) -> None:
        self._minhash, self._scratch = minhash, scratch
        self._load = expr(
            f"sum({_SHINGLES_PER_SLOT} + n_shingles) / {_SHINGLES_PER_SLOT * block_size}"
        )

        banded = sketches.select(
            "doc_id", posexplode(minhash.buckets("signature")).alias("band", "bucket")
        )
        buckets = banded.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("size")
        )
        shared_buckets = scratch.materialize(buckets.where("size > 1").drop("size"))
        self._members = scratch.materialize(banded.join(shared_buckets, "bucket"))

        candidates = (
            self._members.groupBy("doc_id")
            .agg(F.min("leader").alias("leader"))
            .join(sketches, "doc_id")
        )
        columns = ("doc_id", "leader", "n_shingles", "signature", "document.text")
        self._candidates = scratch.materialize(
            with_document(candidates, texts, text_version()).select(*columns)
        )

    def components(self) -> DataFrame:
        n_blocks = self._scratch.materialize(
            self._candidates.groupBy("leader").agg(ceil(self._load).alias("blocks"))
        )
        docs = self._candidates.select("doc_id", "leader", "n_shingles").join(
            n_blocks, "leader"
        )
        initial_components = connected_components(
            self._links(self._seats_by_leader(docs))
        )
        remaining_edges = self._links(
            self._seats_by_bucket(_with_component(docs, initial_components))
        )
        return connected_components(remaining_edges.union(initial_components))

    @staticmethod
    def _seats_by_leader(docs: DataFrame) -> DataFrame:
        salted_keys = ", ".join(
            f"xxhash64(leader, pmod(xxhash64(doc_id, {salt}), blocks))"
            for salt in range(2)
        )
        tile_expr = f"explode(array_distinct(array({salted_keys})))"
        return docs.selectExpr(
            tile_expr, "boolean(NULL)", "int(NULL)", "doc_id", "doc_id"
        ).toDF(*_TILE_MEMBER_COLUMNS)

    def _seats_by_bucket(self, docs: DataFrame) -> DataFrame:
        members = self._scratch.materialize(
            self._members.drop("leader").join(docs, "doc_id")
        )
        buckets = self._unsettled(members)
        tiles = self._seats_in(buckets.where("main IS NULL"), members)
        oversized = buckets.where("main IS NOT NULL")
        if oversized.isEmpty():
            return tiles
        members = members.join(oversized, "bucket", "left_semi")
        members = prune_unmatchable_members(
            members, self._candidates, self._minhash, self._scratch
        )
        return tiles.union(self._seats_in(self._unsettled(members), members))

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the buckets that may contain an untested pair.

        ``main`` is the largest component of a bucket that needs more than one block, and null otherwise.
        """
        component_stats = members.groupBy("bucket", "component").agg(
            self._load.alias("load"),
            F.min("leader").alias("first_leader"),
            F.max("leader").alias("last_leader"),
            F.max("blocks").alias("blocks"),
        )
        buckets = component_stats.groupBy("bucket").agg(
            expr(
                "count(*) = 1 OR min(first_leader) = max(last_leader) AND max(blocks) = 1 AS settled"
            ),
            expr("if(sum(load) > 1, max_by(component, load), NULL) AS main"),
            expr("if(sum(load) > 1, ceil(max(load)), 0) AS main_blocks"),
            expr("greatest(ceil(sum(load) - max(load)), 1) AS other_blocks"),
        )
        return self._scratch.materialize(buckets.where("NOT settled"))

    @staticmethod
    def _seats_in(buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Assign each member to one tile per block it must be compared with. Main component blocks come last."""
        in_main = "component <=> main"
        doc_hash = "xxhash64(doc_id)"
        tiles = members.join(buckets, "bucket").selectExpr(
            "*",
            f"if({in_main}, other_blocks + pmod({doc_hash}, main_blocks), pmod({doc_hash}, other_blocks)) AS own",
            f"explode(sequence(0, other_blocks + if({in_main}, 0, main_blocks) - 1)) AS met",
        )
        tile_expr = "xxhash64(bucket, least(own, met), greatest(own, met))"
        side_expr = "if(own = met, NULL, own > met)"
        return tiles.selectExpr(
            tile_expr, side_expr, "band", "doc_id", "component"
        ).toDF(*_TILE_MEMBER_COLUMNS)

    def _links(self, tiles: DataFrame) -> DataFrame:
        minhash = self._minhash

        def prefilter(tile: pa.Table) -> pa.Table:
            return tile.filter(_Tile(tile, minhash).in_surviving_pair())

        def verify(tile: pa.Table) -> pa.Table:
            return _Tile(tile, minhash).confirmed_links(tile["text"].combine_chunks())

        with_signature = tiles.join(
            self._candidates.select("doc_id", "signature"), "doc_id"
        )
        filtered = (
            with_signature.groupBy("tile")
            .applyInArrow(prefilter, with_signature.schema)
            .drop("signature")
        )
        with_text = filtered.join(
            self._candidates.select("doc_id", "signature", "text"), "doc_id"
        )
        return self._scratch.materialize(
            with_text.groupBy("tile").applyInArrow(
                verify, "source bigint, target bigint"
            )
        )


class _Tile:
    """A group of documents compared pairwise within one task."""

    def __init__(self, docs: pa.Table, minhash: MinHash) -> None:
        self._minhash = minhash
        self._band = docs["band"][0].as_py()
        self._signatures = minhash.unpack(docs["signature"])
        self._components = docs["component"].to_numpy().copy()
        # Each row is compared only with rows of a higher rank.
        self._ranks = (
            np.arange(len(docs))
            if docs["side"].null_count
            else docs["side"].to_numpy().astype(np.int64)
        )
        self._askers = np.flatnonzero(self._ranks < self._ranks.max())

    def in_surviving_pair(self) -> np.ndarray:
        """Return a mask of the rows in at least one pair that passes the signature filter."""
        has_candidate = np.zeros(len(self._ranks), bool)
        for i in self._askers:
            candidates = self._survivors(i, ~(has_candidate & has_candidate[i]))
            has_candidate[candidates] = True
            has_candidate[i] |= len(candidates) > 0
        return has_candidate

    def confirmed_links(self, texts: pa.Array) -> pa.Table:
        """Return a spanning forest of the tile's matching components, with each edge verified on full shingle sets."""
        sets = Ragged.of_rows(
            [
                row
                for batch in slices(texts)
                for row in self._minhash.shingle_sets(batch)
            ]
        )
        shingle_ids, vocabulary = pd.factorize(sets.values)
        sets, sizes, in_current_doc = (
            sets.with_values(shingle_ids),
            sets.lengths(),
            np.zeros(len(vocabulary), bool),
        )
        sources, targets = [], []
        for i in self._askers:
            candidates = self._survivors(i)
            if not len(candidates):
                continue
            candidate_sets = sets.take(candidates)
            in_current_doc[sets[i]] = True
            overlaps = candidate_sets.with_values(
                in_current_doc[candidate_sets.values]
            ).sums()
            in_current_doc[sets[i]] = False
            matches = candidates[
                self._minhash.reaches_threshold(
                    overlaps, sizes[i] + sizes[candidates] - overlaps
                )
            ]
            for component in set(self._components[matches].tolist()):
                sources.append(self._components[i])
                targets.append(component)
                self._components[self._components == component] = self._components[i]
        return pa.table(
            {
                "source": pa.array(sources, pa.int64()),
                "target": pa.array(targets, pa.int64()),
            }
        )

    def _survivors(self, row: int, mask: np.ndarray | bool = True) -> np.ndarray:
        others = np.flatnonzero(
            mask
            & (self._ranks > self._ranks[row])
            & (self._components != self._components[row])
        )
        return (
            self._minhash.survivors(self._signatures, row, others, self._band)
            if len(others)
            else others
        )
