"""Numeric helpers for rounding, clamping and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from isopleth.functions.columns import as_column


def round_float_noise(value: Column | str) -> Column:
    """Round to 6 decimals to remove floating-point error that depends on summation order."""
    return F.rint(as_column(value) * 1e6) / 1e6


def round_half_up(value: Column | str, decimals: int = 1) -> Column:
    """Round to 6 decimals and then to ``decimals``, with ties away from zero. Never returns -0.0.

    The first step makes a mean such as 27.349999999999998 round like the intended 27.35. Scaling to whole
    millionths avoids the decimal object that ``round`` allocates for every value.
    """
    divisor = 10.0 ** (6 - decimals)
    # Scaling by 1 + 1e-15 breaks exact ties, which rint would round to even, without affecting other values.
    scaled = F.rint(F.rint(as_column(value) * 1e6) / divisor * (1 + 1e-15))
    return scaled / 10.0**decimals + 0.0


def nearest_whole(value: Column | str) -> Column:
    """Round to the nearest integer, with ties toward positive infinity."""
    return F.floor(as_column(value) + 0.5)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def bucketize(
    value: Column | str,
    lower_bounds: Sequence[tuple[float, str | Column]],
    default_label: str,
) -> Column:
    """Return the label of the first lower bound <= ``value``, or ``default_label`` if none. Nulls are preserved."""
    value = as_column(value)
    bucket = F.when(value.isNull(), None)
    for bound, label in lower_bounds:
        bucket = bucket.when(value >= bound, label)
    return bucket.otherwise(default_label)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * as_column(part), as_column(total))


def quantile_of_sorted(values: Column | str, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if the array is empty."""
    position = (F.size(values) - 1) * probability
    lower = F.get(values, F.floor(position).cast("int"))
    upper = F.get(values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))
