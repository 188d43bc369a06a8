"""Warehouse creation and compaction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from lotwise.runtime.session import run_concurrently
from lotwise.schemas import CALENDAR, STAR_TABLES, Table
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import table_path

STORED_TABLES = tuple(table for table in STAR_TABLES if table is not CALENDAR)


def create_warehouse(
    spark: SparkSession,
    location: str,
    take_over: str | None = None,
    tables: Sequence[Table] = STORED_TABLES,
) -> Snapshot:
    """Create the six tables with their declared schemas. Existing tables are left unchanged.

    `take_over` is a folder of plain Parquet tables that supplies the initial data for `tables`. They are registered
    in place without copying, so this is fast at any size; `compact_warehouse` copies them into the warehouse.
    """
    snapshot = Snapshot.open(spark, location)
    missing_tables = [
        table for table in STAR_TABLES if table.name not in snapshot.table_names()
    ]
    if not missing_tables:
        return snapshot
    draft = snapshot.begin()
    for table in missing_tables:
        draft.create(table)
    external_tables = [
        table for table in missing_tables if take_over and table in tables
    ]
    run_concurrently(
        spark,
        (
            partial(draft.take_over, table, table_path(take_over, table))
            for table in external_tables
        ),
    )
    return draft.commit()


def compact_warehouse(
    warehouse: Snapshot, tables: Sequence[Table] = STAR_TABLES
) -> Snapshot:
    """Compact each table into one warehouse folder, range-partitioning large ones by job order. Rows are unchanged."""
    draft = warehouse.begin()
    run_concurrently(
        warehouse.spark, (partial(draft.compact, table) for table in tables)
    )
    return draft.commit()
