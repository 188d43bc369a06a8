"""Build a synthetic warehouse and a large commit that appends many batches and updates some in every file."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans.setup import create_warehouse
from lotwise.schemas import BATCH_TABLES, FACT, Table
from lotwise.sources.snapshots import Snapshot

STORED = 100_000
CORRECTED = 2_500
APPENDED = 30_000


def numbered_rows(ids_df: DataFrame, table: Table, units: int = 1) -> DataFrame:
    """Build one job order row or one fact row per `id`, depending on `table`."""
    exprs = dict(
        fact_id="id",
        jo_id="id",
        jo_number="id",
        stage="'coating'",
        actual_output_units=units,
    )
    columns = (
        f"CAST({exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in table.schema
    )
    return ids_df.coalesce(2).selectExpr(*columns)


def create_large_warehouse(spark: SparkSession, location: str) -> Snapshot:
    """Create a warehouse with STORED batches."""
    transaction = create_warehouse(spark, location).begin()
    for table in BATCH_TABLES:
        transaction.append(table, numbered_rows(spark.range(STORED), table))
    return transaction.commit()


def corrected_runs(spark: SparkSession, units: int = 2) -> DataFrame:
    """Return CORRECTED fact rows with updated output units, evenly spaced across the stored IDs."""
    return numbered_rows(spark.range(0, STORED, STORED // CORRECTED), FACT, units)


def open_before_and_after(
    spark: SparkSession, location: str
) -> tuple[Snapshot, Snapshot]:
    """Commit the large change and return the before and after snapshots, as a reader would see them."""
    transaction = (before := create_large_warehouse(spark, location)).begin()
    transaction.upsert(FACT, corrected_runs(spark))
    for table in BATCH_TABLES:
        transaction.append(
            table, numbered_rows(spark.range(STORED, STORED + APPENDED), table)
        )
    return before, Snapshot.open(spark, transaction.commit().root)
