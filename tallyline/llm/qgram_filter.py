"""Approximate matching of passage excerpts within an edit budget (Rasmussen et al., "Efficient q-Gram Filters", 2006).

By the q-gram lemma, an excerpt of m characters that matches with at most k edits retains at least
m + 1 - q * (k + 1) of its q-grams. These lie on k + 1 adjacent diagonals, where a diagonal is the text position
minus the passage position. Shared q-grams are therefore counted in overlapping bands of diagonals, and only
bands that reach the threshold are verified. Verification uses local alignment, so an excerpt can start and end
anywhere.

If an excerpt is within the error rate, so is one of its halves. The bounds therefore only need to hold for
excerpts shorter than twice the minimum length, and no match within the budget is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.ragged import Ragged, concat_ranges
from tallyline.llm.texts import GOLDEN_RATIO_32

# Sentinels outside the Unicode range, so they never match a character.
_GAP, _PASSAGE_END = 0x110000, 0x110001
_INFINITE_COST = 2**62
_SLOTS_PER_GRAM = 8
_HITS_AT_ONCE = 1_000_000
_CELLS_PER_BATCH = 1_000_000


def select_best_occurrences(matches: Sequence[np.ndarray]) -> np.ndarray:
    """Return the best of the ``occurrences`` per text and passage as sorted (text, passage, edits, start, end) rows."""
    ordered = np.unique(np.concatenate(matches), axis=0)
    best = ordered[np.diff(ordered[:, :2], axis=0, prepend=-1).any(axis=1)]
    rows, passages, _, starts, _, _, ends, edits = best.T
    return np.column_stack([rows, passages, edits, starts, ends])


class PassageIndex:
    """An inverted q-gram index over passages of at least ``q`` code points, with an edit budget for each passage.

    An excerpt is a whole passage or, if ``min_length`` is given, any substring of at least that length. Its budget
    is ``error_rate`` edits per character, capped so that at least one q-gram always remains intact.
    """

    def __init__(
        self, passages: Ragged, q: int, error_rate: float, min_length: int | None = None
    ) -> None:
        self._passages = passages
        self._q = q
        self._lengths = passages.lengths()
        self._rate = Fraction(error_rate).limit_denominator(10_000)
        self.budgets = self._budget(self._lengths)
        self._longest, self._most_edits = int(self._lengths.max()), int(
            self.budgets.max()
        )
        self.longest_occurrence = self._longest + self._most_edits
        self._shortest = np.minimum(self._lengths, min_length or self._longest)

        sizes = np.arange(
            self._shortest.max(), min(2 * self._shortest.max(), self._longest + 1)
        )
        self._least_shared = self._least_left(sizes, per_edit=q) + 1 - q
        self._least_score = self._least_left(sizes, per_edit=2)
        self._short_edits = int(self._budget(sizes).max())
        # A band spans two strips of diagonals, each wider than the edit budget for excerpts of these sizes.
        self._strip_bits, self._place_bits = (
            self._short_edits.bit_length(),
            self._longest.bit_length(),
        )

        self._slot_bits = (len(passages.values) * _SLOTS_PER_GRAM).bit_length()
        starts = concat_ranges(passages.offsets[:-1], self._lengths - q + 1)
        slots = self._slots(passages.values)[starts]
        starts = starts[np.argsort(slots, kind="stable")]
        self._owners = passages.owners()[starts]
        self._places = passages.places()[starts]
        sizes = np.bincount(slots, minlength=2**self._slot_bits)
        self._occupied = sizes > 0
        self._slot_starts = np.append(0, np.cumsum(sizes)).astype(np.int32)

    def find(self, texts: Ragged) -> np.ndarray:
        """Return the best match of each passage in each text as sorted (text, passage, edits, start, end) rows."""
        return select_best_occurrences([self.occurrences(texts)])

    def occurrences(self, texts: Ragged) -> np.ndarray:
        """Return a subset of excerpt matches that includes the best for each text and passage, which sorts first.

        Each row is (text, passage, cost, start, prefix length, suffix length, end, edits), where the prefix and
        suffix are the parts of the passage outside the excerpt. The cost is proportional to the number of edits
        minus ``error_rate`` times the excerpt length.
        """
        padding = self._most_edits + 1
        padded = texts.padded(_GAP, padding, self._q)
        matches = [np.zeros((0, 8), np.int64)]
        for passages, diagonals in self._bands(padded.values):
            # A band can span several texts, so align it with each one separately.
            first, last = (
                np.clip(
                    np.searchsorted(padded.offsets, edge, "right") - 1,
                    0,
                    len(texts) - 1,
                )
                for edge in (
                    diagonals,
                    diagonals + self._band_width(0) + self._lengths[passages],
                )
            )
            rows = concat_ranges(first, last - first + 1)
            passages, diagonals = np.repeat(passages, last - first + 1), np.repeat(
                diagonals, last - first + 1
            )
            bands = np.column_stack(
                [rows, passages, diagonals - padded.offsets[rows] - padding]
            )
            if len(bands):
                matches.extend(
                    self._verify(texts, bands[np.argsort(self._lengths[passages])])
                )
        return np.concatenate(matches)

    def _budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            lengths * self._rate.numerator // self._rate.denominator,
            lengths // self._q - 1,
        )

    def _least_left(self, sizes: np.ndarray, per_edit: int) -> np.ndarray:
        """Return each passage's minimum of ``length - per_edit * budget`` over its excerpts of the given sizes."""
        running_min = np.minimum.accumulate(sizes - per_edit * self._budget(sizes))
        full_scores = self._lengths - per_edit * self.budgets
        return np.where(
            self._lengths < sizes[0],
            full_scores,
            running_min.take(self._lengths - sizes[0], mode="clip"),
        )

    def _band_width(self, edits: int) -> int:
        """Return the width of two strips plus ``edits`` diagonals on each side."""
        return (2 << self._strip_bits) + 2 * edits

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add false positives, which alignment filters out."""
        n_grams = len(code_points) - self._q + 1
        hashes = np.zeros(n_grams, np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + n_grams]
            hashes *= np.uint32(GOLDEN_RATIO_32)
        return hashes >> (32 - self._slot_bits)

    def _bands(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, the passage and first diagonal of each band that reaches the q-gram threshold."""
        slots = self._slots(code_points)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots.take(positions)
        starts = self._slot_starts.take(slots)
        counts = self._slot_starts.take(slots + 1) - starts
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(counts) // _HITS_AT_ONCE, prepend=-1)
        )
        for first, end in pairwise([*batch_starts, len(positions)]):
            batch = slice(
                first,
                np.searchsorted(
                    positions, positions[end - 1] + self.longest_occurrence
                ),
            )
            yield self._count(
                np.repeat(positions[batch], counts[batch]),
                concat_ranges(starts[batch], counts[batch]),
            )

    def _count(
        self, positions: np.ndarray, gram_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = self._places.take(gram_idx)
        strips = (
            self._owners.take(gram_idx) << 32
            | (positions - offsets + self._longest) >> self._strip_bits
        )
        # Count each q-gram once per strip, even if a repetitive text hits it several times.
        hits = np.sort(strips << self._place_bits | offsets)
        strips = hits[np.diff(hits, prepend=-1) > 0] >> self._place_bits
        last_needed = np.arange(len(strips)) + self._least_shared.take(strips >> 32) - 1
        meets_threshold = (last_needed < len(strips)) & (
            strips.take(last_needed, mode="clip") <= strips + 1
        )
        passages, first_strips = np.divmod(np.unique(strips[meets_threshold]), 2**32)
        return passages, (first_strips << self._strip_bits) - self._longest

    def _verify(self, texts: Ragged, bands: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the matches in ``bands``, given as (text, passage, first diagonal) rows.

        A low-cost alignment that is too short can mask a costlier one that is long enough. Where that may have
        happened, the range of start offsets is bisected and each half is realigned.
        """
        bands = np.concatenate(
            [
                self._promising(texts, batch)
                for batch in self._parts(bands, self._short_edits)
            ]
        )
        n_starts = (self._lengths - self._shortest + 1)[bands[:, 1]]
        pending = np.column_stack([bands, np.zeros_like(n_starts), n_starts])
        while len(pending):
            matches, unresolved = zip(
                *(
                    self._align(texts, batch)
                    for batch in self._parts(pending, self._most_edits)
                )
            )
            yield from matches
            *band, low, high = np.concatenate(unresolved).T
            halves = pairwise([low, (low + high) // 2, high])
            pending = np.concatenate(
                [np.column_stack([*band, *half]) for half in halves]
            )

    def _parts(self, bands: np.ndarray, edits: int) -> Iterator[np.ndarray]:
        batch_size = max(
            _CELLS_PER_BATCH // (self._longest * self._band_width(edits)), 1
        )
        return (
            bands[start : start + batch_size]
            for start in range(0, len(bands), batch_size)
        )

    def _mismatches(self, texts: Ragged, bands: np.ndarray, edits: int) -> np.ndarray:
        """Return a mask of text and passage mismatches, indexed by (passage offset, band, diagonal)."""
        rows, passages, diagonals = bands.T
        width = self._band_width(edits)
        length = self._lengths[passages].max()
        regions = _extract_padded_slices(
            texts, rows, diagonals - edits, length + width - 1, _GAP
        )
        patterns = _extract_padded_slices(
            self._passages, passages, np.zeros_like(passages), length, _PASSAGE_END
        )
        return np.not_equal(
            sliding_window_view(regions, width, axis=1).swapaxes(0, 1),
            patterns.T[..., None],
            order="C",
        )

    def _promising(self, texts: Ragged, bands: np.ndarray) -> np.ndarray:
        """Keep the bands whose best score, ``length - 2 * edits``, reaches the minimum for a valid excerpt.

        Most bands share only a short phrase with the passage and are dropped here.
        """
        mismatches = self._mismatches(texts, bands, self._short_edits)
        offsets = np.arange(len(mismatches) + 1, dtype=np.int32)[:, None]
        cells = np.broadcast_to(
            offsets[..., None], (len(offsets), *mismatches.shape[1:])
        ).copy()
        _extend_alignments(cells, mismatches, np.int32(2))
        return bands[
            (offsets - cells.min(axis=2)).max(axis=0) >= self._least_score[bands[:, 1]]
        ]

    def _align(self, texts: Ragged, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Align the excerpts whose start offset is in ``[low, high)``, the last two columns of each band.

        Return the best match found in each band, and the bands that may still contain a better one.
        """
        rows, passages, diagonals, low, high = bands.T
        mismatches = self._mismatches(texts, bands[:, :3], self._most_edits)
        width = mismatches.shape[2]
        lengths = self._lengths[passages]
        min_lengths = self._shortest[passages]
        offsets = np.arange(len(mismatches) + 1)[:, None]
        diagonals = diagonals - self._most_edits
        gain, penalty = self._rate.as_integer_ratio()

        # Each cell packs three digits into one integer: alignment cost, text start and passage start. Until the cost
        # is unpacked, the skipped passage prefix is penalised instead of rewarding the aligned characters.
        base = len(offsets) + width
        origins = np.maximum(diagonals, 0)
        positions = (
            np.maximum(diagonals[:, None] + np.arange(base - 1), 0) - origins[:, None]
        )
        skip_costs = np.where(
            (low <= offsets) & (offsets < high),
            offsets * (gain * base**2 + 1),
            _INFINITE_COST,
        )
        text_starts = sliding_window_view(positions * base, width, axis=1).swapaxes(
            0, 1
        )
        cells = np.add(text_starts, skip_costs[..., None], order="C")
        _extend_alignments(cells, mismatches, np.int64(penalty * base**2))

        packed = cells.min(axis=2)
        ends = np.minimum(
            diagonals + offsets + cells.argmin(axis=2), texts.lengths()[rows]
        )
        costs = packed // base**2 - gain * offsets
        starts = origins + packed // base % base
        prefix = packed % base
        sizes = offsets - prefix
        edits = (costs + gain * sizes) // penalty
        feasible = (costs <= 0) & (low + min_lengths <= offsets) & (offsets <= lengths)
        valid = feasible & (sizes >= min_lengths) & (edits <= self._budget(sizes))
        sort_keys = packed - gain * base**2 * offsets
        best = sort_keys.min(axis=0, initial=_INFINITE_COST, where=valid)
        matches = np.stack(
            np.broadcast_arrays(
                rows, passages, costs, starts, prefix, lengths - offsets, ends, edits
            ),
            2,
        )
        unresolved = (feasible & ~valid & (sort_keys <= best)).any(axis=0) & (
            high - low > 1
        )
        return matches[valid & (sort_keys == best)], bands[unresolved]


def _extract_padded_slices(
    texts: Ragged, rows: np.ndarray, starts: np.ndarray, length: int, fill_value: int
) -> np.ndarray:
    """Extract ``length`` code points from each row at its start offset, using ``fill_value`` when out of bounds."""
    positions = starts[:, None] + np.arange(length)
    in_bounds = (positions >= 0) & (positions < texts.lengths()[rows, None])
    slices = np.full(positions.shape, fill_value, np.uint32)
    slices[in_bounds] = texts.values[(texts.offsets[rows, None] + positions)[in_bounds]]
    return slices


def _extend_alignments(
    cells: np.ndarray, mismatches: np.ndarray, edit_cost: np.integer
) -> None:
    """Run the banded edit distance recurrence in place, replacing each cell's start cost with its minimum path cost."""
    # Subtracting these costs turns insertions into a running minimum and doubles the cost of a deletion.
    insertion_costs = np.arange(cells.shape[2], dtype=cells.dtype) * edit_cost
    cells -= insertion_costs
    for prev_row, row, substitution_costs in zip(
        cells, cells[1:], mismatches * edit_cost
    ):
        substitution_costs += prev_row
        np.minimum(row, substitution_costs, out=row)
        np.minimum(row[:, :-1], prev_row[:, 1:] + 2 * edit_cost, out=row[:, :-1])
        np.minimum.accumulate(row, axis=1, out=row)
    cells += insertion_costs
