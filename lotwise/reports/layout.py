"""File layout of the fact table, used to estimate the cost of corrections and decide when to compact."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lotwise.functions.dates import format_month
from lotwise.operators.measures import get_blending_runs
from lotwise.schemas import FACT
from lotwise.sources.snapshots import FILE_COLUMN, Snapshot

ROWS_PER_TASK = 1_000_000


def rewrite_cost_by_month(warehouse: Snapshot) -> DataFrame:
    """Return each blending month's fact row count and the number of files and rows that correcting it would rewrite.

    The join's partition count is based on row count. File names compress extremely well in a shuffle, so if Spark
    sized partitions by shuffle bytes, each task would have to sort gigabytes of them.
    """
    fact = warehouse.read(FACT, with_files=True)
    row_count = sum(folder.rows for folder in warehouse.folders(FACT))
    num_partitions = max(
        warehouse.spark.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK)
    )
    blending_months = (
        get_blending_runs(warehouse.read(FACT))
        .select("jo_id", "month_id")
        .repartition(num_partitions, "jo_id")
    )
    fact_with_month = (
        fact.select("jo_id", FILE_COLUMN)
        .repartition(num_partitions, "jo_id")
        .join(blending_months.hint("shuffle_hash"), "jo_id")
    )
    month_file_counts = fact_with_month.groupBy("month_id", FILE_COLUMN).agg(
        count("*").alias("of_month")
    )
    by_month = month_file_counts.join(
        fact.groupBy(FILE_COLUMN).count(), FILE_COLUMN
    ).groupBy(format_month("month_id").alias("month"))
    costs = by_month.agg(
        F.sum("of_month").alias("fact_rows"),
        count("*").alias("files"),
        F.sum("count").alias("rows_in_files"),
    )
    pct_of_fact = col("rows_in_files") * 100 / fact.agg(count("*")).scalar()
    return costs.withColumn("pct_of_fact", pct_of_fact).orderBy("month")
