"""Exact top-k sparse dot products (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).

Posting lists are split into blocks by fixed row ranges, and each segment stores its maximum weight. These maxima give
an upper bound on the score of any row in a block, so blocks that cannot reach the current top k are skipped.
"""

from __future__ import annotations

import numpy as np

from tallyline.llm.ragged import Ragged, concat_ranges


class BlockMaxIndex:
    """An inverted index over rows of distinct term IDs below ``n_terms``, with positive ``weights``."""

    def __init__(
        self, terms: Ragged, weights: np.ndarray, n_terms: int, block_size: int = 128
    ) -> None:
        self._block_rows = block_size
        self._blocks = len(terms) // block_size + 1
        rows = terms.owners()
        segment_ids = terms.values * self._blocks + rows // block_size
        order = np.argsort(segment_ids, kind="stable")
        self._places = rows[order] % block_size
        self._weights = weights[order]
        self._starts = np.searchsorted(
            segment_ids[order], np.arange(n_terms * self._blocks + 1)
        )
        self._maxima = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._maxima, (terms.values, rows // block_size), weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, optional: int = 0
    ) -> tuple[np.ndarray, ...]:
        """Return up to ``k`` rows with the highest positive scores, and those scores. Ties are broken by row order.

        The last ``optional`` terms contribute to the score, but rows that match only those terms are not returned.
        """
        n_match_terms = len(terms) - optional
        # Sum both bounds and scores term by term, so floating-point rounding never makes a score exceed its bound.
        upper_bounds = np.cumsum(weights[:, None] * self._maxima[terms], axis=0)
        upper_bounds = upper_bounds.max(axis=0, initial=0) * upper_bounds[
            :n_match_terms
        ].any(axis=0)
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        step = 1
        while len(pending_blocks):
            new_rows, new_scores = self._read(
                terms, weights, n_match_terms, pending_blocks[:step]
            )
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[step:]
            step = step * 4
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return rows, scores

    def _read(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        n_match_terms: int,
        blocks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``blocks`` that contain any of the first ``n_match_terms`` terms, and their scores."""
        segment_ids = (terms[:, None] * self._blocks + blocks).ravel()
        lengths = self._starts[segment_ids + 1] - self._starts[segment_ids]
        postings = concat_ranges(self._starts[segment_ids], lengths)
        term_indices, block_indices = np.divmod(
            np.repeat(np.arange(len(segment_ids)), lengths), len(blocks)
        )
        slots = block_indices * self._block_rows + self._places[postings]
        scores = np.bincount(slots, weights[term_indices] * self._weights[postings])
        matches = np.flatnonzero(np.bincount(slots[term_indices < n_match_terms]))
        return (
            blocks[matches // self._block_rows] * self._block_rows
            + matches % self._block_rows,
            scores[matches],
        )
