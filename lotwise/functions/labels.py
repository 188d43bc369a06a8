"""Display labels and sort keys for report tables."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_position, concat, length, lit, substring, when

from lotwise.functions.ratios import rounded_ratio


def truncate_label(label: Column, max_length: int = 40) -> Column:
    """Truncate a label to `max_length` characters, appending '...' if it was longer."""
    return when(
        length(label) > max_length, concat(substring(label, 1, max_length), lit("..."))
    ).otherwise(label)


def format_millions(units: Column) -> Column:
    """Format a count in millions with one decimal place, such as '12.5M'."""
    return concat(rounded_ratio(units, lit(1_000_000), 1).cast("string"), lit("M"))


def position_in(value: Column, ordered_values: Iterable[str]) -> Column:
    """Return the value's position in `ordered_values` as a custom sort key, e.g. for stages in process order."""
    return array_position(lit(list(ordered_values)), value)
