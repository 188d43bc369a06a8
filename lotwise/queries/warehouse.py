"""Queries that build, load, maintain and audit the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from lotwise import schemas
from lotwise.operators import audit
from lotwise.operators.merge import INSERTED, UNCHANGED, UPDATED
from lotwise.operators.quarantine import quarantine_invalid_records
from lotwise.operators.targets import standard_targets
from lotwise.operators.totals import BATCH_TOTALS
from lotwise.plans import maintenance
from lotwise.plans.anonymize import publish_anonymized
from lotwise.plans.backfill import backfill
from lotwise.plans.load import LoadResult, load_batches, load_incrementally
from lotwise.plans.publish import publish_reports
from lotwise.plans.recovery import simulate_restart
from lotwise.plans.refresh import audit_changes, enable_totals
from lotwise.plans.restate import publish_restatement
from lotwise.plans.setup import compact_warehouse
from lotwise.queries import batches
from lotwise.queries.trial import create_temp_warehouse
from lotwise.reports import layout, volume
from lotwise.reports.listings import describe_corrections, describe_runs
from lotwise.reports.loss import estimated_loss_by_stage
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import (
    BATCH_SHEET,
    BATCH_TABLES,
    CALENDAR,
    FACT,
    JOB_ORDERS,
    MACHINES,
    PRODUCTS,
    TARGETS,
)
from lotwise.sources.buckets import bucket_batches
from lotwise.sources.changes import ChangedBatches, changed_rows
from lotwise.sources.landing import land_files
from lotwise.sources.records import TABLE, Delivery
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import read_cleaning_lists, read_table, table_path
from lotwise.sources.warehouse import open_star, run_sql
from lotwise.star import Star

# Standard post-load check in Spark SQL. The unpartitioned window sorts only one row per machine.
MACHINE_LOAD_QUESTION = """
SELECT
    machine_name,
    machine_type,
    stage,
    batch_count,
    row_number() OVER (
        ORDER BY
            array_position(array('wet_granulation', 'dry_blending', 'compression', 'coating', 'encapsulation'), stage),
            batch_count DESC,
            machine_type,
            machine_name
    ) AS sort_order
FROM (SELECT machine_id, count(*) AS batch_count FROM fact_batch_production GROUP BY machine_id)
JOIN dim_machine USING (machine_id)
ORDER BY sort_order
"""

_IS_NEW = f"action <=> '{INSERTED}' AS is_new"


def _read_sheet_and_corrections(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, BATCH_SHEET), read_table(
        spark, folder, schemas.GENERIC_CORRECTIONS
    )


def _load_sheets(spark: SparkSession, folder: str) -> LoadResult:
    source_path = table_path(folder, BATCH_SHEET)
    cleaning_lists = read_cleaning_lists(spark, folder)
    return load_batches(
        spark,
        source_path,
        create_temp_warehouse(spark, folder).root,
        cleaning_lists,
        TABLE,
    )


def _load_and_get_snapshots(
    spark: SparkSession, folder: str
) -> tuple[Snapshot, Snapshot]:
    after = _load_sheets(spark, folder).warehouse
    return Snapshot.open(spark, after.root, after.version - 1), after


def _backfill_star(spark: SparkSession, folder: str) -> Star:
    sheet = read_table(spark, folder, BATCH_SHEET)
    cleaning_lists = read_cleaning_lists(spark, folder)
    return Star(
        backfill(
            Delivery(sheet), Scratch(spark).path("warehouse"), cleaning_lists
        ).warehouse.read
    )


def _with_fact_row_counts(
    dimension: DataFrame, fact: DataFrame, id_column: str
) -> DataFrame:
    row_counts = fact.groupBy(id_column).agg(count("*").alias("fact_rows"))
    return dimension.join(row_counts, id_column, "left").fillna({"fact_rows": 0})


def create_warehouse(
    spark: SparkSession, folder: str, effective_date: date = date(2025, 7, 1)
) -> DataFrame:
    """Create the six tables, import the existing targets, add the standard targets and return all targets."""
    change = maintenance.add_targets(
        create_temp_warehouse(spark, folder, [TARGETS]),
        standard_targets(spark, effective_date),
    )
    return change.rows.selectExpr(
        "target_id", *TARGETS.key, "target_yield_pct", "notes", _IS_NEW
    )


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load all sheets that pass validation into the existing warehouse and return the full fact table."""
    star = Star(_load_sheets(spark, folder).warehouse.read)
    return describe_runs(star, star.fact, star.job_orders)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheets and return row counts per table: processed, inserted, updated, unchanged and lineage-updated."""
    return _load_sheets(spark, folder).table_counts()


def load_and_restate_months(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheets, then write and return pre- and post-load monthly metrics. Log any constraint violations."""
    return publish_restatement(
        *_load_and_get_snapshots(spark, folder), Scratch(spark).path("restatement")
    ).restated_months


def load_and_refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheets in three validated increments that refresh the totals, then publish all reports from the totals.

    The last two increments contain one file each. Returns the final totals by blending month, generic and dosage form.
    """
    sheet = read_table(spark, folder, BATCH_SHEET).drop("received_at")
    cleaning_lists = read_cleaning_lists(spark, folder)
    last_files = (
        sheet.select("source_file").distinct().orderBy(desc("source_file")).take(2)
    )
    warehouse = enable_totals(
        compact_warehouse(create_temp_warehouse(spark, folder), BATCH_TABLES)
    )
    warehouse = load_incrementally(
        warehouse, sheet, cleaning_lists, [name for (name,) in last_files]
    )
    publish_reports(spark, warehouse.root, Scratch(spark).path("reports"))
    return volume.monthly_production_totals(
        warehouse.read(BATCH_TOTALS), warehouse.read(PRODUCTS)
    )


def corrections_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheets and return old and new values for existing runs whose machine, date, output or yield changed."""
    before, after = _load_and_get_snapshots(spark, folder)
    return describe_corrections(
        Star(after.read), changed_rows(before, after, FACT, with_appended=False)
    )


def audit_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheets and return violations of all constraints, reading only the changed batches and stored keys."""
    return audit_changes(
        ChangedBatches(
            *_load_and_get_snapshots(spark, folder), Scratch(spark, packed=True)
        )
    )


def load_workbooks_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archived workbooks to a landing directory, load them and return the fact rows written."""
    with Scratch(spark) as scratch:
        landing_dir = scratch.path("workbooks")
        cleaning_lists = read_cleaning_lists(spark, folder)
        land_files(read_table(spark, folder, schemas.BATCH_WORKBOOKS), landing_dir)
        result = load_batches(
            spark,
            landing_dir,
            create_temp_warehouse(spark, folder).root,
            cleaning_lists,
            "xlsx",
        )
    runs = result.tables[FACT.name].rows
    job_orders = result.tables[JOB_ORDERS.name].rows
    return describe_runs(Star(result.warehouse.read), runs, job_orders, "source_file")


def load_star_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt, restart and rerun a load, and return the state visible to readers after each phase."""
    delivery = Delivery(read_table(spark, folder, BATCH_SHEET).drop("received_at"))
    return simulate_restart(
        delivery,
        create_temp_warehouse(spark, folder).root,
        read_cleaning_lists(spark, folder),
    )


def backfill_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new warehouse from all sheets and return its fact rows with the source of each yield."""
    star = _backfill_star(spark, folder)
    return describe_runs(
        star, star.fact, star.job_orders, "yield_source", "is_overage", "source_file"
    )


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sheet rows that a backfill would quarantine, with their lineage and rejection reason."""
    sheet = read_table(spark, folder, BATCH_SHEET)
    cleaning_lists = read_cleaning_lists(spark, folder)
    return quarantine_invalid_records(sheet, cleaning_lists, Scratch(spark)).quarantine


def sheet_to_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new warehouse from raw sheets and return the loss and number of estimated yields per stage."""
    report = estimated_loss_by_stage(_backfill_star(spark, folder))
    return report.withColumn("total_loss_units", col("total_loss_units").cast("double"))


def merge_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new products from the sheets and return the updated dimension."""
    warehouse = create_temp_warehouse(spark, folder, [PRODUCTS])
    change = maintenance.merge_products(
        warehouse, *_read_sheet_and_corrections(spark, folder)
    )
    return change.rows.selectExpr("product_id", *PRODUCTS.key, _IS_NEW)


def merge_machine_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert machines from the sheets and return the updated dimension."""
    warehouse = create_temp_warehouse(spark, folder, [MACHINES])
    change = maintenance.merge_machines(
        warehouse, read_table(spark, folder, BATCH_SHEET)
    )
    return change.rows.selectExpr(
        "machine_id", "machine_name", "machine_type", "stage", "is_active", _IS_NEW
    )


def merge_job_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert job orders from the sheets and return the updated dimension with each row's product and merge action."""
    warehouse = create_temp_warehouse(spark, folder, [PRODUCTS, JOB_ORDERS])
    change = maintenance.merge_job_orders(
        warehouse, *_read_sheet_and_corrections(spark, folder)
    )
    merged = change.warehouse.read(JOB_ORDERS).join(
        change.rows.select("jo_id", "action"), "jo_id", "left"
    )
    job_orders = merged.fillna({"action": UNCHANGED}).join(
        change.warehouse.read(PRODUCTS), "product_id"
    )
    return job_orders.select(
        "jo_id", "jo_number", "batch_size", "lot_number", *PRODUCTS.key, "action"
    )


def correct_production_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving sheet corrections into the fact table and return each changed row's old and new values."""
    warehouse = create_temp_warehouse(spark, folder, [MACHINES, JOB_ORDERS, FACT])
    change = maintenance.correct_fact(warehouse, read_table(spark, folder, BATCH_SHEET))
    return change.rows.selectExpr(
        *("jo_id", "stage", "action"),
        *("previous.machine_id AS old_machine_id", "machine_id AS new_machine_id"),
        *("previous.date_id AS old_date_id", "date_id AS new_date_id"),
        *(
            "previous.actual_output_units AS old_output_units",
            "actual_output_units AS new_output_units",
        ),
        *("previous.yield_pct AS old_yield_pct", "yield_pct AS new_yield_pct"),
    )


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write a contiguous date dimension and return it with the fact row count for each day."""
    calendar = maintenance.extend_calendar(
        create_temp_warehouse(spark, folder, [])
    ).warehouse.read(CALENDAR)
    return _with_fact_row_counts(calendar, open_star(spark, folder).fact, "date_id")


def retire_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the listed machines as inactive and return all machines with their retained fact row counts."""
    retirements = read_table(spark, folder, schemas.MACHINE_RETIREMENTS)
    change = maintenance.retire_machines(
        create_temp_warehouse(spark, folder, [MACHINES]), retirements
    )
    newly_retired = f"action <=> '{UPDATED}' AS newly_retired"
    machines = change.rows.selectExpr(
        "machine_id", "machine_name", "is_active", newly_retired
    )
    return _with_fact_row_counts(machines, open_star(spark, folder).fact, "machine_id")


def rewrite_cost_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the fact table and return how much of it would be rewritten to correct each blending month."""
    return layout.rewrite_cost_by_month(
        compact_warehouse(create_temp_warehouse(spark, folder, [FACT]), [FACT])
    )


def bucketed_stage_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Write a bucketed copy of the stored batches and return per-batch losses, computed without a shuffle."""
    bucket_batches(warehouse := create_temp_warehouse(spark, folder, BATCH_TABLES))
    return batches.batch_stage_loss(spark, warehouse.root)


def publish_anonymized_warehouse(
    spark: SparkSession, location: str, secret: bytes = b"for trials only"
) -> DataFrame:
    """Write a copy for external analysts with product names and job order numbers masked, and return its fact rows."""
    anonymized = publish_anonymized(
        spark, location, Scratch(spark).path("anonymized"), secret
    )
    star = Star(lambda table: anonymized.read(anonymized.table(table.name)))
    return (
        star.fact.drop("batch_size")
        .join(star.job_orders.drop("product_id"), "jo_id")
        .join(star.products, "product_id")
        .join(star.machines, "machine_id", "left")
        .select(
            *(
                "fact_id",
                "jo_id",
                "jo_alias",
                "batch_size",
                "product_id",
                "product_alias",
                "generic_name",
            ),
            *(
                "dosage_form",
                "stage",
                "machine_name",
                "date_id",
                "actual_output_units",
                "yield_pct",
            ),
        )
    )


def audit_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Return the failures from twelve checks of key integrity, referential integrity and batch consistency."""
    return audit.audit_warehouse(open_star(spark, location))


def audit_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Return violations of the stored tables' key, foreign key, not-null, allowed-value, length and range constraints."""
    return audit.audit_constraints(open_star(spark, location))


def adhoc_sql_machine_load(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of batches processed per machine, using the warehouse's SQL interface."""
    return run_sql(spark, location, MACHINE_LOAD_QUESTION)
