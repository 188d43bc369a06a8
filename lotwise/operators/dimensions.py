"""Build the members of the product, machine and date dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    get,
    lit,
    max_by,
    month,
    posexplode,
    quarter,
    struct,
    weekday,
    weekofyear,
    year,
)

from lotwise import plant
from lotwise.functions.cells import is_machine_name
from lotwise.functions.dates import to_date_id
from lotwise.operators import rules
from lotwise.schemas import MACHINE_COLUMNS, MACHINE_ROLES, PRODUCTS


def extract_products(records_df: DataFrame) -> DataFrame:
    """Return the distinct products that satisfy the table's constraints. Expects corrected generic names."""
    return (
        records_df.select(*PRODUCTS.key)
        .filter(~rules.violates_any(rules.TABLE_VALUE_RULES[PRODUCTS.name]))
        .distinct()
    )


def extract_machine_references(
    records_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per machine reference, with `machine_name` and `role` (an index into MACHINE_ROLES)."""
    exploded_df = records_df.select(
        *passthrough_columns,
        posexplode(array(*MACHINE_COLUMNS)).alias("role", "machine_name"),
    )
    return exploded_df.filter(is_machine_name(col("machine_name")))


def extract_machines(records_df: DataFrame, by_file: bool = False) -> DataFrame:
    """Return the distinct machines in upper-cased records, each with the type and stage of its last role.

    With `by_file`, the role comes from the last file that references the machine, as if the files were loaded
    sequentially, and `source_file` identifies that file.
    """
    lineage_columns = ["source_file"] if by_file else []
    last_role = (
        max_by("role", struct(*lineage_columns, "role")) if by_file else F.max("role")
    )
    by_machine = extract_machine_references(records_df, lineage_columns).groupBy(
        "machine_name"
    )
    return by_machine.agg(
        last_role.alias("role"), *(F.max(name).alias(name) for name in lineage_columns)
    ).select(
        "machine_name",
        get(lit([role.machine_type for role in MACHINE_ROLES]), "role").alias(
            "machine_type"
        ),
        get(lit([role.stage for role in MACHINE_ROLES]), "role").alias("stage"),
        *lineage_columns,
    )


def build_date_dimension(
    spark: SparkSession,
    start: date = plant.CALENDAR_START,
    end: date = plant.CALENDAR_END,
) -> DataFrame:
    """Return one row per day from `start` to `end` inclusive, with ISO weeks and weekdays but calendar years."""
    date_column = "full_date"
    dates_df = spark.range(0, (end - start).days + 1, numPartitions=1).selectExpr(
        f"DATE'{start}' + int(id) AS {date_column}"
    )
    return dates_df.select(
        to_date_id(date_column).alias("date_id"),
        date_column,
        year(date_column).alias("year"),
        quarter(date_column).alias("quarter"),
        month(date_column).alias("month"),
        date_format(date_column, "MMMM").alias("month_name"),
        weekofyear(date_column).alias("week_number"),
        (weekday(date_column) + 1).alias("day_of_week"),
        date_format(date_column, "EEEE").alias("day_name"),
        (weekday(date_column) >= 5).alias("is_weekend"),
    )
