"""A failure recovery drill that verifies readers never see a partial load on a given file system."""

from contextlib import suppress
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from lotwise.operators.cleaning import CleaningLists
from lotwise.plans.load import load_delivery, log_progress
from lotwise.plans.upserts import UpsertResult
from lotwise.runtime.session import run_concurrently
from lotwise.schemas import LOADED_TABLES, LONG, TEXT, Table, schema_of
from lotwise.sources.records import Delivery
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import create_small_table
from lotwise.sources.warehouse import open_warehouse


class SimulatedLoadFailure(Exception):
    """Raised deliberately to interrupt a load during the recovery drill."""


def _inject_failure(upserted: UpsertResult) -> None:
    raise SimulatedLoadFailure(f"stopped after {upserted.table.name} was written")


# Maps each drill phase to the progress callback invoked after a table is written.
_PHASES = {"stopped": _inject_failure, "restarted": log_progress, "rerun": log_progress}
_REPORT_SCHEMA = schema_of(
    phase=TEXT, table_name=TEXT, row_count=LONG, rows_added=LONG, changed_ids=LONG
)


def count_changed_ids(table: Table, before: Snapshot, after: Snapshot) -> int:
    """Count natural keys whose ID changed or was removed. Files are immutable, so identical folders need no scan."""
    if before.folders(table) == after.folders(table):
        return 0
    return (
        before.read(table)
        .join(after.read(table), sorted({*table.key, *table.identity}), "left_anti")
        .count()
    )


def _build_phase_history(table: Table, states: list[Snapshot]) -> list[tuple]:
    counts = [snapshot.read(table).count() for snapshot in states]
    return [
        (
            phase,
            table.name,
            count,
            count - previous_count,
            count_changed_ids(table, *snapshot_pair),
        )
        for phase, (previous_count, count), snapshot_pair in zip(
            _PHASES, pairwise(counts), pairwise(states)
        )
    ]


def simulate_restart(
    delivery: Delivery, location: str, lists: CleaningLists
) -> DataFrame:
    """Interrupt a real load between table writes, restart it, then rerun it.

    Returns the state of each table as seen by readers after each phase: the row count, the number of rows added, and
    the number of natural keys whose ID changed.
    """
    spark = delivery.rows.sparkSession
    snapshots = [open_warehouse(spark, location)]
    for callback in _PHASES.values():
        with suppress(SimulatedLoadFailure):
            load_delivery(snapshots[-1], delivery, lists, progress=callback)
        snapshots.append(open_warehouse(spark, location))
    histories = run_concurrently(
        spark,
        (partial(_build_phase_history, table, snapshots) for table in LOADED_TABLES),
    )
    return create_small_table(
        spark, (row for history in histories for row in history), _REPORT_SCHEMA
    )
