"""Exact percentiles for low-cardinality values, such as whole days or stored yields.

Each group is aggregated to one row per distinct value before sorting, so the sort cost is independent of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull


def histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the `count`, cumulative count (`reached`) and group `total` for each group and non-null value."""
    window = Window.partitionBy(*keys)
    bins_df = df.filter(isnotnull(value_column)).groupBy(*keys, value_column).count()
    return bins_df.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy(value_column)),
            "total": F.sum("count").over(window),
        }
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate a group's `histogram` to the smallest value with at least `percent` percent of rows at or below it."""
    return expr(f"min(if(reached * 100 >= total * {percent}, {value_column}, NULL))")
