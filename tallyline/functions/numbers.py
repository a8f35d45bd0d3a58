"""Arithmetic on integers and on amounts that may be null or non-finite."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    rint,
    when,
)

_MAX_REGULAR_AMOUNT = 1e12


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(column))


def finite_or_zero(column: str) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    return when(is_finite(column), col(column).cast("double")).otherwise(0.0)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)


def count_below(sorted_values: Sequence[int], column: str) -> Column:
    """Count the entries of ``sorted_values`` (ascending) that are less than the column value, using binary search."""
    if not sorted_values:
        return lit(0)
    values_sql = ", ".join(f"{value}L" for value in sorted_values)
    steps_sql = ", ".join(
        str(2**power) for power in reversed(range(len(sorted_values).bit_length()))
    )
    merge_sql = f"(found, step) -> if(get(array({values_sql}), found + step - 1) < {column}, found + step, found)"
    return expr(f"aggregate(array({steps_sql}), 0, {merge_sql})")


def to_cents(amount: Column) -> Column:
    """Convert to whole cents, rounding half away from zero and clamping to the bigint range."""
    return _clamp_to_bigint(F.round(amount.cast("double") * 100))


def sum_cents(amount: Column) -> Column:
    """Sum finite amounts, each rounded to cents. On overflow, the total is clamped to the bigint range."""
    return _clamp_to_bigint(F.sum(to_cents(amount).cast("decimal(28, 0)")))


def _clamp_to_bigint(value: Column) -> Column:
    return coalesce(
        value.try_cast("bigint"), when(value > 0, 2**63 - 1).when(value < 0, -(2**63))
    )


def split_money(amount: Column) -> tuple[Column, Column]:
    """Split an amount into whole cents and a remainder, to be summed separately.

    Doubles add whole numbers exactly, and the remainder of a typical price is 0. The sums are
    therefore independent of row order, and retracting an amount leaves no rounding error.
    Unlike a decimal type, the pair can also represent any finite amount.
    """
    cents = when(F.abs(amount) >= _MAX_REGULAR_AMOUNT, 0.0).otherwise(
        rint(amount * 100)
    )
    return cents, amount - cents / 100


def combine_money(cents: Column, remainder: Column) -> Column:
    """Reconstruct an amount from the parts returned by ``split_money``, or from their sums."""
    return cents / 100 + remainder


def money_sum(column: str) -> Column:
    """Sum amounts so that the total of typical prices is independent of row order."""
    cents, remainder = split_money(col(column))
    return combine_money(F.sum(cents), F.sum(remainder))
