"""Means and ratios that are rounded exactly once, half away from zero.

Rounded values feed thresholds and rankings, where an error in the last digit changes which rows a report shows.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, when


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, factor: int = 1
) -> Column:
    """Return `factor * numerator / denominator` as a decimal rounded to `places`, or null if the denominator is zero.

    The quotient is truncated after one extra digit, which is all that rounding needs. Decimal division
    would round at its own scale first, and that double rounding could turn 0.1249999 into 0.13.
    """
    scale = places + 1
    scaled = numerator.cast("decimal(28,4)") * (factor * 10**scale)
    truncated = when(denominator != 0, call_function("div", scaled, denominator))
    return F.round(truncated * lit(Decimal(1).scaleb(-scale)), places)


def rounded_percent(part: Column, total: Column, places: int) -> Column:
    """Return `part` as a rounded percentage of `total`, or null if `total` is zero."""
    return rounded_ratio(part, total, places, factor=100).cast("double")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def summable_yield(stage_yield: Column) -> Column:
    """Cast a stored yield to the widest decimal type that Spark still sums as a long."""
    return stage_yield.cast("decimal(8,4)")


def yield_sum(stage_yield: Column) -> Column:
    """Aggregate stored yields into their exact sum."""
    return F.sum(summable_yield(stage_yield))


def mean_yield(total: Column, count: Column) -> Column:
    """Return a `yield_sum` divided by its count as the nearest double, using a single division of whole numbers."""
    return try_divide((total * 10_000).cast("double"), count * 10_000)


def mean_yield_pct(stage_yield: Column) -> Column:
    """Aggregate non-null yields into their mean, as a percentage rounded to two decimal places."""
    return rounded_percent(yield_sum(stage_yield), F.count(stage_yield), 2)
