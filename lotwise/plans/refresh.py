"""The final step of every job that modifies batches: audit the changes, refresh the totals, and publish.

The audit and refresh are incremental: their cost scales with the changed batches, not the full history.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from lotwise.operators.audit import audit_constraints
from lotwise.operators.rules import TABLE_ROW_RULES, Rule
from lotwise.operators.totals import RUN_TOTALS, TOTALS, apply_totals_delta
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import default_settings, run_concurrently
from lotwise.schemas import BATCH_TABLES, Table
from lotwise.sources.changes import ChangedBatches
from lotwise.sources.snapshots import Draft, Snapshot
from lotwise.sources.warehouse import star_at
from lotwise.summed_star import compute_totals


class IntegrityError(RuntimeError):
    """The written tables violate a constraint and were not published."""


def require_no_failures(audit_df: DataFrame) -> None:
    """Raise IntegrityError listing the failed audit checks, if there are any."""
    if failed_checks := audit_df.filter("failures > 0").collect():
        raise IntegrityError(
            "; ".join(f"{name} fails {count} times" for name, count in failed_checks)
        )


def audit_changes(
    changes: ChangedBatches, value_rules: Mapping[str, Sequence[Rule]] = TABLE_ROW_RULES
) -> DataFrame:
    """Audit constraints on the dimensions and the changed batches, checking the batches against all existing keys.

    Equivalent to a full `audit_constraints` if the previous snapshot was valid and no dimension rows were deleted.
    """
    return audit_constraints(changes.after_with_rivals(), value_rules)


def enable_totals(warehouse: Snapshot) -> Snapshot:
    """Precompute the totals for the standard reports from all existing batches. Subsequent jobs keep them up to date.

    Their batch counts depend on the plant's lead time and final yield thresholds, so rebuild them if those change.
    """
    draft = warehouse.begin()
    star = star_at(warehouse)
    with default_settings(draft.spark):
        run_concurrently(
            draft.spark,
            (
                partial(draft.replace, table, compute_totals(star, table))
                for table in TOTALS
            ),
        )
    return draft.commit()


def publish_changes(before: Snapshot, draft: Draft, check: bool = False) -> Snapshot:
    """Publish a draft based on `before`, refreshing any precomputed totals in the same commit.

    With `check`, raises IntegrityError and publishes nothing if `audit_changes` finds a key or foreign key violation.
    """
    has_changed = any(
        before.folders(table) != draft.folders(table) for table in BATCH_TABLES
    )
    stale_tables = (
        TOTALS if has_changed and RUN_TOTALS.name in draft.table_names() else ()
    )
    if not (check or stale_tables):
        return draft.commit()
    with Scratch(draft.spark, packed=True) as scratch, default_settings(draft.spark):
        changes = ChangedBatches(before, draft, scratch)
        states = (
            run_concurrently(
                draft.spark, [lambda: changes.after, lambda: changes.before]
            )
            if stale_tables
            else ()
        )

        def refresh_totals(table: Table) -> None:
            added_df, removed_df = (compute_totals(state, table) for state in states)
            draft.replace(
                table,
                apply_totals_delta(table, draft.read(table), added_df, removed_df),
            )

        checks = (
            [lambda: require_no_failures(audit_changes(changes, value_rules={}))]
            if check
            else []
        )
        run_concurrently(
            draft.spark,
            [*checks, *(partial(refresh_totals, table) for table in stale_tables)],
        )
    return draft.commit()
