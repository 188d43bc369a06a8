"""Idempotent maintenance jobs that update individual warehouse tables between loads."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, isnull, lit, when

from lotwise.operators import rules
from lotwise.operators.cleaning import (
    correct_generic_names,
    flag_overages,
    parse_cells,
    uppercase_text,
)
from lotwise.operators.dimensions import extract_machines
from lotwise.operators.lookups import KeyLookup
from lotwise.operators.merge import INSERTED, UPDATED
from lotwise.operators.quality import filter_valid_rows
from lotwise.operators.rows import filter_without_pushdown
from lotwise.plans import upserts
from lotwise.plans.refresh import publish_changes
from lotwise.plans.upserts import UpsertResult
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import (
    JOB_ORDERS,
    LINEAGE,
    MACHINES,
    PRODUCTS,
    STATUS_COLUMNS,
    TARGETS,
)
from lotwise.sources.records import Delivery
from lotwise.sources.snapshots import Draft, Snapshot


class MaintenanceResult(NamedTuple):
    """A job's resulting snapshot, the written rows with their `action`, and the row count per action."""

    warehouse: Snapshot
    rows: DataFrame
    counts: dict[str, int]


def _publish(
    warehouse: Snapshot, job: Callable[[Draft], UpsertResult]
) -> MaintenanceResult:
    draft = warehouse.begin()
    result = job(draft)
    return MaintenanceResult(
        publish_changes(warehouse, draft), result.rows, result.counts
    )


def add_targets(warehouse: Snapshot, versions_df: DataFrame) -> MaintenanceResult:
    """Insert target versions with a new (stage, dosage form, effective date) key. Existing versions are never updated.

    Raises ValueError, and inserts nothing, if a version violates a table rule or the input has duplicate keys.
    """
    key_checks_df = versions_df.groupBy(*TARGETS.key).agg(
        count("*").alias("count"),
        F.max(rules.describe_violations(rules.TABLE_VALUE_RULES[TARGETS.name])).alias(
            "broken"
        ),
    )
    if invalid := key_checks_df.filter("count > 1 OR broken IS NOT NULL").first():
        raise ValueError(
            f"target for {invalid.stage} of {invalid.dosage_form}: {invalid.broken or 'offered twice'}"
        )
    return _publish(
        warehouse, lambda draft: upserts.rewrite(draft, TARGETS, versions_df)
    )


def extend_calendar(warehouse: Snapshot) -> MaintenanceResult:
    """Insert missing dates into the date dimension."""
    return _publish(warehouse, upserts.upsert_calendar)


def retire_machines(
    warehouse: Snapshot, retirements_df: DataFrame
) -> MaintenanceResult:
    """Mark the listed machines inactive, preserving their IDs and history. Unknown names are ignored."""
    matched_df = warehouse.read(MACHINES).join(
        retirements_df, "machine_name", "left_semi"
    )
    retired_df = matched_df.select("machine_name", lit(False).alias("is_active"))
    return _publish(
        warehouse,
        lambda draft: upserts.rewrite(
            draft, MACHINES, retired_df, update=["is_active"]
        ),
    )


def merge_products(
    warehouse: Snapshot, sheet_df: DataFrame, corrections_df: DataFrame
) -> MaintenanceResult:
    """Insert the sheet's new, valid products after correcting their generic names."""
    return _publish(
        warehouse,
        lambda draft: upserts.upsert_products(
            draft, correct_generic_names(sheet_df, corrections_df)
        ),
    )


def merge_machines(warehouse: Snapshot, sheet_df: DataFrame) -> MaintenanceResult:
    """Upsert every valid machine found in the sheet's five machine columns."""
    machines_df = extract_machines(uppercase_text(sheet_df)).filter(
        ~rules.violates_any(rules.TABLE_VALUE_RULES[MACHINES.name])
    )
    return _publish(
        warehouse, lambda draft: upserts.upsert_machines(draft, machines_df)
    )


def merge_job_orders(
    warehouse: Snapshot, sheet_df: DataFrame, corrections_df: DataFrame
) -> MaintenanceResult:
    """Upsert each job order's batch size, lot number and product from its latest valid sheet row.

    The result contains the inserted and updated rows. Data files with no changed rows are not rewritten.
    """
    columns = (
        "jo_number",
        "batch_size",
        "lot_number",
        "compounding_date",
        *PRODUCTS.key,
    )
    valid_df = filter_valid_rows(parse_cells(sheet_df)).select(*LINEAGE, *columns)
    entries_df = correct_generic_names(
        upserts.get_latest_job_order_records(valid_df), corrections_df
    ).drop(*LINEAGE, "was_corrected")

    def merge(draft: Draft) -> UpsertResult:
        with Scratch(draft.spark) as scratch:
            materialized_df = scratch.keep(entries_df)
            upserts.upsert_products(draft, materialized_df)
            return upserts.upsert_job_orders(draft, materialized_df, scratch)

    return _publish(warehouse, merge)


def _get_candidate_job_orders(warehouse: Snapshot, sheet_df: DataFrame) -> DataFrame:
    """Return a superset of the existing job orders in the sheet. For a small sheet, most of the table is skipped."""
    return KeyLookup(sheet_df.select("jo_number")).likely_in(warehouse.read(JOB_ORDERS))


def correct_fact(
    warehouse: Snapshot, sheet_df: DataFrame, date_formats: Sequence[str] = ()
) -> MaintenanceResult:
    """Apply late-arriving corrections to existing batches, using the latest valid sheet row for each.

    Machine, date, units and yield are overwritten as recorded, including nulls. Missing stage rows are inserted with
    their job order's product and batch size. The result contains the changed rows, each with its `previous` version.
    """
    valid_df = filter_valid_rows(parse_cells(sheet_df, date_formats))
    valid_df = valid_df.drop(*STATUS_COLUMNS, *PRODUCTS.key, "batch_size", "lot_number")
    job_orders_df = _get_candidate_job_orders(warehouse, sheet_df).select(
        "jo_number", "jo_id", "product_id", "batch_size"
    )
    entries_df = flag_overages(
        uppercase_text(
            upserts.get_latest_job_order_records(valid_df).join(
                job_orders_df, "jo_number"
            )
        )
    )

    def apply_corrections(draft: Draft) -> UpsertResult:
        with Scratch(draft.spark) as scratch:
            numbered_df = upserts.materialize_numbered_entries(entries_df, scratch)
            return upserts.update_fact(
                draft, numbered_df, upserts.STAGE_VALUES, [INSERTED, UPDATED]
            )

    return _publish(warehouse, apply_corrections)


def find_skipped_corrections(
    warehouse: Snapshot, delivery: Delivery, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the unreadable files, invalid rows and unknown job orders that `correct_fact` skips, with a `reason`."""
    existing_df = _get_candidate_job_orders(warehouse, delivery.rows).select(
        "jo_number", "jo_id"
    )
    checked_df = parse_cells(delivery.rows, date_formats).select(
        *LINEAGE,
        "jo_number",
        rules.describe_violations(
            rules.REQUIRED_FIELD_RULES + rules.SHEET_VALUE_RULES
        ).alias("reason"),
    )
    reason = coalesce("reason", when(isnull("jo_id"), "jo_number: not stored")).alias(
        "reason"
    )
    reasons_df = checked_df.join(existing_df, "jo_number", "left").select(
        *LINEAGE, "jo_number", reason
    )
    return delivery.with_unreadable(
        filter_without_pushdown(reasons_df, isnotnull("reason"))
    )
