"""Write plain Parquet tables and read them with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise.operators.cleaning import CleaningLists
from lotwise.runtime.scratch import PARQUET_OPTIONS
from lotwise.schemas import COATING_EXEMPTIONS, GENERIC_CORRECTIONS, Table


def table_path(folder: str, table: Table) -> str:
    """Return the path of `table` within a folder of plain Parquet tables."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from `folder`. Declared columns missing from the files are read as null."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job counts. Uses Arrow to avoid launching Python tasks."""
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _bloom_filter_options(column: str) -> dict[str, object]:
    """Return Parquet options for a Bloom filter on `column`, sized adaptively per row group.

    The false positive rate is low enough that even a lookup of 1,000 values skips nearly all non-matching row groups.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 1e-5,
        f"parquet.bloom.filter.candidates.number#{column}": 12,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 16 << 20,
    }


def write_table(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    found_by: str | None = None,
) -> DataFrame:
    """Write rows to a location that must not exist yet, and return the written table.

    Each file is sorted by `sort_by` and has Bloom filters on `found_by`, so that predicates on those columns can skip
    entire row groups.
    """
    sorted_df = rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
    options = PARQUET_OPTIONS | (_bloom_filter_options(found_by) if found_by else {})
    sorted_df.write.options(**options).partitionBy(*partition_by).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def read_cleaning_lists(
    spark: SparkSession, folder: str | None, date_formats: Sequence[str] = ()
) -> CleaningLists:
    """Load the generic corrections and coating exemptions from `folder`. Both are empty if no folder is given."""
    tables = (GENERIC_CORRECTIONS, COATING_EXEMPTIONS)
    lookup_dfs = (
        read_table(spark, folder, table) if folder else empty_table(spark, table)
        for table in tables
    )
    return CleaningLists(*lookup_dfs, date_formats)
