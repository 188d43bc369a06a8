"""Range-partition the growing tables so that each file holds one range of job orders.

Job order ids are assigned in blending date order, so batches from the same dates are co-located. A correction then
rewrites few files, and lookups and date filters skip unrelated files using Parquet statistics.
"""

from math import ceil

from pyspark.sql import DataFrame

# Rows per range partition. The maximum produces a file of tens of megabytes for each stage of the fact table.
_MIN_ROWS_PER_PARTITION = 4_000
_MAX_ROWS_PER_PARTITION = 5_000_000
# Partitions grow past the minimum size once their count reaches this or the session's shuffle partition count.
_TARGET_PARTITIONS = 32


def sort_by_blending_date(cleaned_df: DataFrame) -> DataFrame:
    """Sort cleaned records into id assignment order. The job order key spreads a high-volume date across tasks."""
    return cleaned_df.orderBy("compounding_date", "jo_number")


def cluster_by_range(df: DataFrame, column: str, row_count: int) -> DataFrame:
    """Range-partition by `column`, with a partition count suited to a table of `row_count` rows."""
    target_partitions = min(
        _TARGET_PARTITIONS,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    num_partitions = max(
        1,
        ceil(row_count / _MAX_ROWS_PER_PARTITION),
        min(target_partitions, row_count // _MIN_ROWS_PER_PARTITION),
    )
    return df.repartitionByRange(num_partitions, column)
