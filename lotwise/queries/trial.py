"""A temporary warehouse for running jobs without modifying the stored tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotwise.plans.setup import STORED_TABLES, create_warehouse
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import Table
from lotwise.sources.snapshots import Snapshot


def create_temp_warehouse(
    spark: SparkSession, folder: str, tables: Sequence[Table] = STORED_TABLES
) -> Snapshot:
    """Create a warehouse seeded with the folder's stored `tables`. It exists until the application ends."""
    return create_warehouse(
        spark, Scratch(spark).path("warehouse"), take_over=folder, tables=tables
    )
