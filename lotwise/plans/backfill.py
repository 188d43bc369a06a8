"""Backfill a warehouse from the full history of sheets in a single run.

Unlike the daily load, a backfill rejects individual rows rather than files, and computes means across all files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lotwise.operators.audit import audit_constraints
from lotwise.operators.cleaning import CleaningLists
from lotwise.operators.dimensions import extract_machines
from lotwise.operators.quarantine import quarantine_invalid_records
from lotwise.plans.load import log_progress, write_records
from lotwise.plans.refresh import publish_changes, require_no_failures
from lotwise.plans.setup import create_warehouse
from lotwise.plans.validate import resolve_date_orders
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import default_settings, run_concurrently
from lotwise.sources.records import Delivery
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import write_table
from lotwise.star import Star


class BackfillResult(NamedTuple):
    """The new warehouse snapshot, and the quarantined rows and unreadable files with their lineage and `reason`."""

    warehouse: Snapshot
    quarantine: DataFrame


def backfill(delivery: Delivery, location: str, lists: CleaningLists) -> BackfillResult:
    """Load all sheet rows as a single input into the warehouse at `location`, creating it if needed.

    Raises IntegrityError, and publishes nothing, unless all IDs and keys are unique and all foreign keys resolve.
    """
    spark = delivery.rows.sparkSession
    warehouse = create_warehouse(spark, location)
    draft = warehouse.begin()
    with Scratch(spark) as scratch, default_settings(spark):
        sheet_df, lists = resolve_date_orders(
            delivery.rows, lists, draft.report_path("date_orders")
        )
        valid_df, invalid_df = quarantine_invalid_records(sheet_df, lists, scratch)

        def write_tables() -> None:
            for result in write_records(
                draft, valid_df, extract_machines(valid_df), scratch
            ):
                log_progress(result)

        def write_quarantine() -> DataFrame:
            return write_table(
                delivery.with_unreadable(invalid_df), draft.report_path("quarantine")
            )

        _, quarantine_df = run_concurrently(spark, [write_tables, write_quarantine])
    require_no_failures(audit_constraints(Star(draft.read), value_rules={}))
    return BackfillResult(publish_changes(warehouse, draft), quarantine_df)
