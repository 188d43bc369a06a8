"""Row-level warehouse reports. Results are unsorted because they can be as large as the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from lotwise.schemas import PRODUCT_KEY
from lotwise.star import Star


def describe_runs(
    star: Star, runs: DataFrame, job_orders: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the given job orders' fact rows with IDs resolved to names, plus lot, batch size and `extra_columns`."""
    return (
        runs.drop("batch_size")
        .join(
            job_orders.select("jo_id", "jo_number", "lot_number", "batch_size"), "jo_id"
        )
        .join(star.products, "product_id")
        .join(star.machines, "machine_id", "left")
        .selectExpr(
            *("jo_number", "stage", *PRODUCT_KEY, "lot_number", "batch_size"),
            *(
                "machine_name",
                "date_id",
                "actual_output_units",
                "double(yield_pct) AS yield_pct",
            ),
            *extra_columns,
        )
    )


def describe_corrections(star: Star, changed_runs: DataFrame) -> DataFrame:
    """Return the old values, new values and source file of each corrected row in the fact table's `changed_rows`."""
    value_columns = ("machine_name", "date_id", "actual_output_units", "yield_pct")
    record = struct(*value_columns)
    is_new = col("change") > 0
    versions = {"old": when(~is_new, record), "new": when(is_new, record)}
    return (
        changed_runs.join(star.machines, "machine_id", "left")
        .groupBy("jo_id", "stage")
        .agg(
            max_by("source_file", "change").alias("file"),
            *(F.max(expr).alias(version) for version, expr in versions.items()),
        )
        .filter("old <> new")
        .join(star.job_orders, "jo_id")
        .selectExpr(
            *("jo_number", "stage", "file AS source_file"),
            *(
                f"{version}.{name} AS {version}_{name}"
                for name in value_columns
                for version in versions
            ),
        )
    )
