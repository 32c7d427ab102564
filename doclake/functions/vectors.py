"""Checks and measures of embedding vectors held as ``array<double>``."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from doclake.functions.arrays import ColumnOrName, bind_once

_MAX_SAFE_MAGNITUDE = 1e140


def peak(vector: ColumnOrName) -> Column:
    """Return the maximum absolute value; NaN if any element is NaN and 0 if there are none."""
    return greatest(array_max(vector), -array_min(vector), lit(0.0))


def is_finite(vector: ColumnOrName) -> Column:
    """Check that a vector is non-null with no null, NaN or infinite elements; never returns null."""
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    has_no_nulls = ~array_contains(vector, math.inf)
    return coalesce(has_no_nulls & (peak(vector) < math.inf), lit(False))


def is_sound(vector: ColumnOrName) -> Column:
    """Check that a vector is finite and nonzero; never returns null."""
    return is_finite(vector) & (peak(vector) > 0)


def norm(vector: ColumnOrName) -> Column:
    """Return the L2 norm, rescaling by the max absolute value if squaring could over- or underflow."""

    def compute_norm(max_abs: Column) -> Column:
        needs_rescaling = (max_abs > 0) & ~max_abs.between(
            1 / _MAX_SAFE_MAGNITUDE, _MAX_SAFE_MAGNITUDE
        )
        rescaled_norm = max_abs * _unscaled_norm(_divide(vector, max_abs))
        return when(needs_rescaling, rescaled_norm).otherwise(_unscaled_norm(vector))

    return bind_once(peak(vector), compute_norm)


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a finite, nonzero vector to unit length, pre-scaling to avoid overflow and underflow."""
    scaled = _divide(vector, peak(vector))
    return bind_once(scaled, lambda bound: _divide(bound, _unscaled_norm(bound)))


def euclidean_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return norm(zip_with(left, right, lambda a, b: a - b))


def _unscaled_norm(vector: ColumnOrName) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _divide(vector: ColumnOrName, divisor: Column) -> Column:
    return bind_once(divisor, lambda bound: transform(vector, lambda x: x / bound))
