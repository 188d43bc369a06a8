"""Parsers for manually entered sheet cells. Malformed values return null instead of raising an error.

Nearly all cells take a fast path that needs only a regex check and a cast. The rest take a fallback path that binds
the regex match to a lambda. This also keeps codegen from putting a whole row's parsing in one method, which would be
too large for the JVM to compile.
"""

from collections.abc import Callable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
)

_SPACE = r"\p{IsWhite_Space}*+"
_PLAIN_WHOLE_NUMBER = r"\A\d{1,18}+\z"
_PLAIN_NUMBER = r"\A-?+\d{1,18}+(?:\.\d++)?+\z"
_NUMBER = rf"\A{_SPACE}([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+){_SPACE}\z"
_YEAR_FIRST = r"(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?+"
_MONTH_FIRST = r"\d\d?+/\d\d?+/(?!0000)\d{4}"
_DATE = rf"\A{_SPACE}({_MONTH_FIRST}|{_YEAR_FIRST}){_SPACE}\z"
_SLASH_DATE = rf"\A({_SPACE})(\d\d?+)/(\d\d?+)/(\d{{4}}{_SPACE})\z"
_TRIMMED = rf"(?s)\A{_SPACE}(.*\P{{IsWhite_Space}})"
# Yields above this threshold are interpreted as percentages.
PERCENT_ABOVE = 10
# Words that mark a machine cell as a note ("c/o toll plant", "see logbook") rather than a machine name.
PLACEHOLDER_WORDS = ("c/o", "logbook")

_MAGNITUDE_LIMIT = 1e18
# Allows 18 integer digits, so that overflow starts at a magnitude of exactly 10^18.
_EXACT_DECIMAL_TYPE = "decimal(38,20)"


def upper_case(cell: Column) -> Column:
    """Convert to Unicode upper case. Plain `upper` uses the JVM locale, which in Turkish maps i to a dotted I."""
    return upper(collate(cell, "UNICODE")).cast("string")


def is_machine_name(cell: Column) -> Column:
    """Check whether a machine cell holds a name rather than a placeholder. Returns null for a null cell."""
    lowered = lower(cell)
    return ~reduce(or_, (lowered.contains(word) for word in PLACEHOLDER_WORDS))


def _parse_match(
    cell: Column, pattern: str, parse: Callable[[Column], Column]
) -> Column:
    """Apply `parse` to the pattern's first capture group, or return null if there is no match."""
    return get(transform(regexp_extract_all(cell, lit(pattern)), parse), 0)


def to_day(cell: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or M/d/yyyy format."""

    def normalize_date(text: Column) -> Column:
        year_first = concat_ws(
            "-", substring(text, -4, 4), substring_index(text, "/", 2)
        )
        return when(
            text.contains("/"), replace(year_first, lit("/"), lit("-"))
        ).otherwise(text)

    return (
        when(cell.rlike(rf"\A{_YEAR_FIRST}\z"), cell)
        .otherwise(_parse_match(cell, _DATE, normalize_date))
        .try_cast("date")
    )


def is_slash_date(cell: Column) -> Column:
    """Check whether a cell has the form M/d/yyyy or d/M/yyyy, even if it is not a valid date."""
    return cell.contains("/") & cell.rlike(_SLASH_DATE)


def swap_day_and_month(cell: Column) -> Column:
    """Swap the day and month of a slash-separated date, leaving other values unchanged."""
    return regexp_replace(cell, _SLASH_DATE, "$1$3/$2/$4")


@cache
def day_reader(*formats: str) -> Callable[[Column], Column]:
    """Return a parser that tries `to_day`, then each Spark datetime pattern, such as 'd-MMM-yyyy' for 5-Jan-2026."""

    def parse_fallback(text: Column) -> Column:
        return coalesce(*(try_to_date(text, pattern) for pattern in formats))

    return (
        (
            lambda cell: coalesce(
                to_day(cell), _parse_match(cell, _TRIMMED, parse_fallback)
            )
        )
        if formats
        else to_day
    )


def is_blank(cell: Column) -> Column:
    """Check whether a cell is null, empty or whitespace-only."""
    return cell.isNull() | cell.rlike(rf"\A{_SPACE}\z")


def to_number(cell: Column) -> Column:
    """Parse a decimal number with a magnitude below 10^18 as a double.

    A plain cast would also accept `NaN`, `Infinity` and `1d`, and would fail on non-breaking spaces.
    """

    def parse_double(text: Column) -> Column:
        value = text.cast("double")
        magnitude = F.abs(value)
        rounded_up_to_limit = (magnitude == _MAGNITUDE_LIMIT) & text.try_cast(
            _EXACT_DECIMAL_TYPE
        ).isNotNull()
        return when((magnitude < _MAGNITUDE_LIMIT) | rounded_up_to_limit, value)

    return when(cell.rlike(_PLAIN_NUMBER), cell.cast("double")).otherwise(
        _parse_match(cell, _NUMBER, parse_double)
    )


def to_whole_number(cell: Column) -> Column:
    """Parse a cell like `to_number`, but return a long, or null if the value is not an integer."""

    def parse_long(text: Column) -> Column:
        decimal_value = text.try_cast(_EXACT_DECIMAL_TYPE)
        is_integer = F.abs(text.cast("double")).between(1, _MAGNITUDE_LIMIT) & (
            decimal_value % 1 == 0
        )
        return when(~text.rlike(r"\A[^eE]*[1-9]"), 0).when(
            is_integer, decimal_value.cast("long")
        )

    return when(cell.rlike(_PLAIN_WHOLE_NUMBER), cell.cast("long")).otherwise(
        _parse_match(cell, _NUMBER, parse_long)
    )


def to_lenient_number(cell: Column) -> Column:
    """Parse a cell like `to_number`, also accepting a decimal comma and a percent sign."""
    return to_number(replace(replace(cell, lit(","), lit(".")), lit("%")))


def as_fraction(value: Column, percent_above: float = PERCENT_ABOVE) -> Column:
    """Normalize a yield to a fraction, treating values above `percent_above` as percentages.

    Scaling to an integer before dividing converts 96.215 to exactly the same double as 0.96215, so both round alike.
    """
    scaled = rint(value * 1e9)
    fraction = when(scaled / 1e9 == value, scaled / 1e11).otherwise(value / 100)
    return when(value > percent_above, fraction).otherwise(value)
