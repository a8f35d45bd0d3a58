"""Shingling, MinHash signatures and candidate pair filtering for near-duplicate detection.

Candidate pairs match on an entire LSH band. Their signatures are compared one batch of hashes at a time, and
pairs are pruned once they are unlikely to reach the similarity threshold. The remaining pairs are verified exactly
(Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyline.llm.ragged import Ragged, concat_ranges
from tallyline.llm.texts import mix64, word_hashes

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, signature binary"

_HASH_TYPE = np.dtype("<u2")
_BATCH_HASHES = 32
_BATCHES = 5


class MinHash:
    """Finds pairs whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    LSH banding misses a pair at the threshold with probability at most ``miss_probability``. A candidate is pruned
    only if its posterior probability of reaching the threshold is below that value divided by the number of batches.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_probability: float = 1e-5,
    ) -> None:
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words > 0):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < miss_probability < 1 and at least one word per shingle"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.shingle_words = shingle_words
        self.hashes = _BATCHES * _BATCH_HASHES
        self.bands, self.band_hashes = _choose_band_params(
            threshold, self.hashes, miss_probability
        )
        self.least_matches = [
            _compute_min_matches(
                batch * _BATCH_HASHES, threshold, miss_probability / _BATCHES
            )
            for batch in range(1, _BATCHES + 1)
        ]
        self._multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words produces one shingle, or none if it has no words.
        """
        words = word_hashes(texts)
        counts = np.maximum(
            words.lengths() - self.shingle_words + 1, words.lengths() > 0
        )
        padded = words.padded(0, 0, self.shingle_words)
        starts = concat_ranges(padded.offsets[:-1], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix64(shingles ^ padded.values[offset:][starts])
        return Ragged.of_lengths(shingles, counts).tally()[0]

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns. Signatures keep the lower 16 bits of each minimum hash."""
        sets = self.shingle_sets(texts)
        non_empty = np.flatnonzero(sets.lengths())
        hashes32 = sets.values.astype(np.uint32)
        starts = sets.offsets[non_empty]
        signatures = np.zeros((len(sets), self.hashes), _HASH_TYPE)
        for hash_index, multiplier in enumerate(self._multipliers):
            signatures[non_empty, hash_index] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        digests = [hashlib.blake2b(row, digest_size=16).digest() for row in sets]
        return [sets.lengths(), digests, [row.tobytes() for row in signatures]]

    def buckets(self, signature: str) -> Column:
        """Return an array column with one LSH bucket key per band."""
        size = self.band_hashes * _HASH_TYPE.itemsize
        keys = (
            f"xxhash64({band}, substring({signature}, {band * size + 1}, {size}))"
            for band in range(self.bands)
        )
        return expr(f"array({', '.join(keys)})")

    def unpack(self, signatures: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), _HASH_TYPE).reshape(
            -1, self.hashes
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray, band: int | None
    ) -> np.ndarray:
        """Return the row indices in ``candidates`` that collide with ``row`` and may still reach the threshold.

        If ``band`` is given, skip pairs that collide in an earlier band so each pair is tested in only one bucket.
        """
        width = (self.bands if band is None else band) * self.band_hashes
        equal = signatures[candidates, :width] == signatures[row, :width]
        collides = (
            equal.reshape(len(candidates), width // self.band_hashes, self.band_hashes)
            .all(axis=2)
            .any(axis=1)
        )
        candidates = candidates[collides if band is None else ~collides]

        matches = np.zeros(len(candidates), np.int64)
        for batch_index, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch = slice(
                batch_index * _BATCH_HASHES, (batch_index + 1) * _BATCH_HASHES
            )
            matches += (signatures[candidates, batch] == signatures[row, batch]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def reaches_threshold(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )


def _choose_band_params(
    threshold: float, n_hashes: int, miss_probability: float
) -> tuple[int, int]:
    """Return the count and width of the widest bands that fit in a signature and satisfy ``miss_probability``."""
    for width in range(n_hashes, 0, -1):
        for n_bands in range(1, n_hashes // width + 1):
            if (1 - threshold**width) ** n_bands <= miss_probability:
                return n_bands, width
    raise ValueError(
        f"{n_hashes} hashes cannot find a similarity of {threshold} that surely"
    )


def _compute_min_matches(n_hashes: int, threshold: float, min_posterior: float) -> int:
    """Return the minimum number of matching hashes for which P(similarity >= threshold) reaches ``min_posterior``.

    With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior, whose mass above the
    threshold t equals the Binomial(n + 1, t) CDF at m.
    """
    posterior = 0.0
    for matches in range(n_hashes):
        posterior += (
            math.comb(n_hashes + 1, matches)
            * threshold**matches
            * (1 - threshold) ** (n_hashes + 1 - matches)
        )
        if posterior >= min_posterior:
            return matches
    return n_hashes
