"""Arithmetic on date id (yyyyMMdd) and month id (yyyyMM) columns, which are passed by name.

The id encodes the full date, so reports can filter and group on it without joining the calendar dimension.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, expr


def to_date_id(date_col: str) -> Column:
    """Convert a date to a date id."""
    return expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + dayofmonth({date_col})"
    )


def date_id_to_date(date_id: str) -> Column:
    """Convert a date id to a date."""
    return expr(
        f"make_date(int({date_id} DIV 10000), int({date_id} DIV 100 % 100), {date_id} % 100)"
    )


def date_id_to_month_id(date_id: str) -> Column:
    """Convert a date id to a month id."""
    return expr(f"int({date_id} DIV 100)")


def date_id_to_quarter(date_id: str) -> Column:
    """Return the quarter (1 to 4) of a date id."""
    return expr(f"int(({date_id} DIV 100 % 100 + 2) DIV 3)")


def month_start(month_id: str) -> Column:
    """Return the first day of the month."""
    return expr(f"make_date(int({month_id} DIV 100), {month_id} % 100, 1)")


def in_year(date_id: str, year: int) -> Column:
    """Check whether the date is in `year`, using a range predicate that can be pushed down to the Parquet scan."""
    return col(date_id).between(year * 10_000 + 101, year * 10_000 + 1231)


def format_month(month_id: str) -> Column:
    """Format a month id as 'yyyy-MM'."""
    return date_format(month_start(month_id), "yyyy-MM")


def month_labels(month_id: str) -> tuple[Column, Column]:
    """Return the `month` ('2025-01') and `month_short` ('Jan') columns for a monthly report."""
    return format_month(month_id).alias("month"), date_format(
        month_start(month_id), "MMM"
    ).alias("month_short")
