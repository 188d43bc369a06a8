"""Infer from a file's values whether dates such as 3/4/2026 are day first or month first.

A date that is valid in only one of the two orders counts as a vote for that order. Votes are counted per file and date
column, since different people fill in different stages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, expr, when

from lotwise.functions import cells
from lotwise.operators.rows import join_null_safe
from lotwise.schemas import DATE_COLUMNS, LINEAGE

MONTH_FIRST = "month_first"
DAY_FIRST = "day_first"
AMBIGUOUS = "ambiguous"
NO_SLASH_DATES = "none"

_FILE_COLUMN_KEYS = ["source_file", "date_column"]


def _unpivot_date_cells(sheet: DataFrame) -> DataFrame:
    return sheet.unpivot(
        list(LINEAGE), list(DATE_COLUMNS), "date_column", "cell"
    ).filter("cell IS NOT NULL")


def date_orders(sheet: DataFrame) -> DataFrame:
    """Return the vote counts and inferred `date_order` for each file and non-empty `date_column`.

    `date_order` is the majority order, AMBIGUOUS on a tie, or NO_SLASH_DATES. Duplicate rows are all counted.
    """
    cell = col("cell")
    month_first_valid, day_first_valid = (
        cells.to_day(text).isNotNull().cast("int")
        for text in (cell, cells.swap_day_and_month(cell))
    )
    votes_df = _unpivot_date_cells(sheet).withColumn(
        "vote", when(cells.is_slash_date(cell), month_first_valid - day_first_valid)
    )
    margin = F.sum("vote")
    date_order = (
        when(margin > 0, MONTH_FIRST)
        .when(margin < 0, DAY_FIRST)
        .when(margin == 0, AMBIGUOUS)
        .otherwise(NO_SLASH_DATES)
    )
    return votes_df.groupBy(*_FILE_COLUMN_KEYS).agg(
        expr("count_if(vote > 0) AS month_first_votes"),
        expr("count_if(vote < 0) AS day_first_votes"),
        date_order.alias("date_order"),
    )


def filter_uncertain_orders(date_orders_df: DataFrame) -> DataFrame:
    """Return the `date_orders` results that need manual review: ambiguous, or with votes for both orders."""
    return date_orders_df.filter(
        f"date_order = '{AMBIGUOUS}' OR month_first_votes > 0 AND day_first_votes > 0"
    )


def parse_date_cells(sheet: DataFrame, date_orders_df: DataFrame) -> DataFrame:
    """Return one row per non-null date cell, with its column's `date_orders` result and the parsed `stage_date`.

    Slash dates are parsed month first unless the column is DAY_FIRST, and become null if invalid in that order.
    """
    joined_df = join_null_safe(
        _unpivot_date_cells(sheet), date_orders_df, _FILE_COLUMN_KEYS, "left"
    )
    normalized_cell = when(
        col("date_order") == DAY_FIRST, cells.swap_day_and_month(col("cell"))
    ).otherwise(col("cell"))
    stage_date = cells.to_day(col("cell")).alias("stage_date")
    return joined_df.withColumn("cell", normalized_cell).select(
        *LINEAGE, *date_orders_df.drop("source_file").columns, stage_date
    )


def normalize_to_month_first(sheet: DataFrame, date_orders_df: DataFrame) -> DataFrame:
    """Swap day and month in the slash dates of DAY_FIRST columns so that cleaning parses them correctly."""
    day_first_df = date_orders_df.filter(col("date_order") == DAY_FIRST)
    columns_by_file_df = day_first_df.groupBy("source_file").agg(
        collect_set("date_column").alias("_day_first")
    )
    normalized_columns = {
        name: when(
            array_contains("_day_first", name), cells.swap_day_and_month(col(name))
        ).otherwise(col(name))
        for name in DATE_COLUMNS
    }
    return (
        join_null_safe(sheet, columns_by_file_df, ["source_file"], "left")
        .withColumns(normalized_columns)
        .drop("_day_first")
    )
