"""Sizing parameters for Spark's mergeable sketches."""

from __future__ import annotations

import math

# 2**14 registers give a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch with m slots overcounts by at most 3.5 / m of the total count, at a load factor of 3/4.
_SKETCH_ERROR_FACTOR = 3.5
_LOAD_FACTOR = 0.75


def get_max_items_tracked(error: float) -> int:
    """Return the ``approx_top_k`` sketch size that limits overcounting to ``error`` times the total count.

    The sketch includes every item whose relative frequency exceeds ``2 * error``.
    """
    if not 0 < error < 1:
        raise ValueError(f"the error must be a share between 0 and 1: {error}")
    return math.ceil(_LOAD_FACTOR * _SKETCH_ERROR_FACTOR / error)
