"""Trailing window sums over arbitrarily long series of fact rows, without processing a whole series in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    when,
)

_RUN_ORDER = ("date_id", "jo_id")
_MAX_SLICES = 20_000


def with_slices(runs: DataFrame, num_slices: int) -> DataFrame:
    """Add a `slice` number, non-decreasing in run order, that splits the runs into ranges of roughly equal size.

    A run's position is estimated from the number of runs on earlier days, and by interpolating its `jo_id` between
    that day's minimum and maximum, so even a single high-volume day is spread across many slices.
    """
    jo_id = col("jo_id").cast("double")
    daily_stats = runs.groupBy("date_id").agg(
        count("*").alias("_runs"),
        F.min(jo_id).alias("_lowest"),
        F.max(jo_id).alias("_highest"),
    )
    daily_offsets = daily_stats.selectExpr(
        "*",
        "sum(_runs) OVER (ORDER BY date_id) - _runs AS _before",
        "sum(_runs) OVER () AS _all",
    )
    position_sql = "_before + (_runs - 1) * coalesce(try_divide(jo_id - _lowest, _highest - _lowest), 0)"
    # Safe to broadcast: one row per calendar day, regardless of the number of runs.
    joined = runs.join(broadcast(daily_offsets), "date_id")
    return joined.selectExpr(
        *runs.columns, f"floor(({position_sql}) / _all * {num_slices}) AS slice"
    )


def _trailing_sum(value: Column, window_size: int, window: WindowSpec) -> Column:
    """Sum `value` over the preceding `window_size` rows, or return null if there are fewer.

    Subtracting two cumulative sums is cheaper than evaluating a sliding frame.
    """
    cumulative_sum = F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_before_window = F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, -window_size - 1)
    )
    return when(
        row_number().over(window) > window_size,
        cumulative_sum - coalesce(sum_before_window, lit(0)),
    )


def filter_by_trailing_sums(
    runs: DataFrame,
    series_keys: Sequence[str],
    sums: dict[str, Column],
    window_size: int,
    condition: Column,
    num_slices: int | None = None,
) -> DataFrame:
    """Return the dated runs whose integer `sums` over the preceding `window_size` runs satisfy `condition`.

    Runs are partitioned by `series_keys` and ordered by date and job order. A first window computes the sums within
    slices of that order, covering all but the first `window_size` runs of each slice. The predecessors of those runs
    are among the first and last `window_size` runs of the slices, so a second window over only these boundary rows
    computes the remaining sums exactly.
    """
    num_slices = num_slices or min(
        int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SLICES
    )
    slice_window = Window.partitionBy(*series_keys, "slice").orderBy(*_RUN_ORDER)
    is_boundary = (row_number().over(slice_window) <= window_size) | lead(
        "slice", window_size
    ).over(slice_window).isNull()
    slice_sums = {
        name: _trailing_sum(value, window_size, slice_window)
        for name, value in sums.items()
    }
    sliced = with_slices(runs, num_slices).withColumns(
        {**slice_sums, "at_edge": is_boundary}
    )

    # Interior rows already have their sums and pass through in separate, per-slice window partitions.
    boundary_window = Window.partitionBy(*series_keys, "inner_slice").orderBy(
        *_RUN_ORDER
    )
    return (
        sliced.filter(col("at_edge") | condition)
        .withColumn("inner_slice", when(~col("at_edge"), col("slice")))
        .withColumns(
            {
                name: coalesce(name, _trailing_sum(value, window_size, boundary_window))
                for name, value in sums.items()
            }
        )
        .filter(condition)
        .select(*runs.columns, *sums)
    )
