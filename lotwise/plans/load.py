"""The main load: clean, deduplicate and validate batch sheets, then upsert the dimension and fact tables.

The result is equivalent to loading the files sequentially in name order, but all files are processed in one job and
the five tables are published atomically.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.operators import gate
from lotwise.operators.cleaning import CleaningLists
from lotwise.operators.dimensions import extract_machines
from lotwise.operators.merge import ACTIONS
from lotwise.plans import upserts
from lotwise.plans.refresh import publish_changes
from lotwise.plans.upserts import UpsertResult
from lotwise.plans.validate import resolve_date_orders, get_file_results
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import default_settings, run_concurrently
from lotwise.schemas import LOAD_LOG, LONG, TEXT, schema_of
from lotwise.sources.records import Delivery, read_delivery
from lotwise.sources.snapshots import Draft, Snapshot
from lotwise.sources.tables import create_small_table, write_table
from lotwise.sources.warehouse import open_warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's published snapshot, per-table upsert results, per-file statuses and validation findings."""

    warehouse: Snapshot
    tables: dict[str, UpsertResult]
    files: DataFrame
    findings: DataFrame
    refused_files: int

    def table_counts(self) -> DataFrame:
        """Return per-table counts of rows processed, inserted, updated, unchanged, and changed in lineage only."""
        counts = {
            name: [result.counts[action] for action in ACTIONS]
            for name, result in self.tables.items()
        }
        schema = schema_of(
            table_name=TEXT, rows_processed=LONG, **dict.fromkeys(ACTIONS, LONG)
        )
        return create_small_table(
            self.warehouse.spark,
            ((name, sum(row), *row) for name, row in counts.items()),
            schema,
        )


def log_progress(upserted: UpsertResult) -> None:
    """Log the number of rows processed for a table, in total and by action."""
    log.info(
        "%s: %d rows processed %s",
        upserted.table.name,
        sum(upserted.counts.values()),
        upserted.counts,
    )


def write_records(
    draft: Draft,
    records_df: DataFrame,
    machines_df: DataFrame,
    scratch: Scratch,
    keep_later: bool = False,
) -> Iterator[UpsertResult]:
    """Upsert valid, cleaned records and their `extract_machines` output into the five tables.

    Yields each table's result after it is written.
    """
    yield from run_concurrently(
        draft.spark,
        [
            lambda: upserts.upsert_products(draft, records_df),
            lambda: upserts.upsert_machines(draft, machines_df, keep_later),
            lambda: upserts.upsert_calendar(draft),
        ],
    )
    yield from upserts.upsert_batches(draft, records_df, scratch, keep_later)


def load_delivery(
    warehouse: Snapshot,
    delivery: Delivery,
    lists: CleaningLists,
    keep_later: bool = False,
    progress: Callable[[UpsertResult], None] = log_progress,
    check: bool = False,
) -> LoadResult:
    """Load raw sheet rows. Each file is cleaned independently, and files that fail validation are skipped entirely.

    Every file's status is written to the warehouse's load log, with unreadable files recorded as rejected.
    The load is idempotent. `keep_later` handles out-of-order files by preserving batches that were loaded from a
    later file. With `check`, the written rows are audited against the existing keys before they are published.
    """
    draft, table_results = warehouse.begin(), {}
    with Scratch(draft.spark, packed=True) as scratch, default_settings(draft.spark):
        checked = gate.check_records(
            *resolve_date_orders(
                delivery.rows, lists, draft.report_path("date_orders")
            ),
            scratch
        )
        file_results_df = draft.upsert(LOAD_LOG, get_file_results(delivery, checked))
        accepted_df = gate.filter_accepted_records(checked, file_results_df)

        def write_tables() -> None:
            machines_df = extract_machines(accepted_df, by_file=True)
            for result in write_records(
                draft, accepted_df, machines_df, scratch, keep_later
            ):
                table_results[result.table.name] = result
                progress(result)

        def write_findings() -> DataFrame:
            return write_table(gate.findings(checked), draft.report_path("findings"))

        count_rejected_files = file_results_df.filter("NOT passed").count
        _, findings_df, rejected_count = run_concurrently(
            draft.spark, [write_tables, write_findings, count_rejected_files]
        )
    if rejected_count:
        log.warning(
            "%d files were refused; see %s and %s",
            rejected_count,
            LOAD_LOG.name,
            draft.report_path("findings"),
        )
    return LoadResult(
        publish_changes(warehouse, draft, check),
        table_results,
        file_results_df,
        findings_df,
        rejected_count,
    )


def load_incrementally(
    warehouse: Snapshot, sheet_df: DataFrame, lists: CleaningLists, cuts: Sequence[str]
) -> Snapshot:
    """Load whole files in name order, starting a new audited load at each file name in `cuts`."""
    for boundary in sorted(cuts):
        is_earlier = col("source_file") < boundary
        warehouse = load_delivery(
            warehouse, Delivery(sheet_df.filter(is_earlier)), lists, check=True
        ).warehouse
        sheet_df = sheet_df.filter(~is_earlier)
    return load_delivery(warehouse, Delivery(sheet_df), lists, check=True).warehouse


def load_batches(
    spark: SparkSession,
    source: str,
    location: str,
    lists: CleaningLists,
    source_format: str = "any",
    check: bool = False,
) -> LoadResult:
    """Load a folder of workbooks and exports, or a table of raw rows, into the warehouse at `location`.

    Raises FileNotFoundError, before anything is written, if the source or the warehouse is missing.
    """
    warehouse = open_warehouse(spark, location)
    with Scratch(spark) as scratch:
        return load_delivery(
            warehouse,
            read_delivery(spark, source, source_format, scratch),
            lists,
            check=check,
        )
