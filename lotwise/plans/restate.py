"""Report the impact of loads on a warehouse: current constraint violations and restated monthly figures."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotwise.operators.audit import audit_constraints
from lotwise.plans.refresh import audit_changes
from lotwise.reports.restatement import restated_months
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import run_concurrently
from lotwise.schemas import Table
from lotwise.sources.changes import ChangedBatches
from lotwise.sources.snapshots import Snapshot
from lotwise.star import Star

log = logging.getLogger(__name__)


class Restatement(NamedTuple):
    """The two published tables: old and new figures by month and stage, and the violated constraints."""

    restated_months: DataFrame
    broken_constraints: DataFrame


def publish_restatement(
    before: Snapshot, after: Snapshot, destination: str, full_audit: bool = False
) -> Restatement:
    """Compare two warehouse snapshots and audit the changed batches, or all batches if `full_audit` is set.

    Logs a warning for each violated constraint.
    """
    spark, star = after.spark, Star(after.read)
    draft = Snapshot.open(spark, destination).begin()

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return draft.replace(Table(name, df.schema), df)

    def write_audit() -> DataFrame:
        with Scratch(spark, packed=True) as scratch:
            audit_df = (
                audit_constraints(star)
                if full_audit
                else audit_changes(ChangedBatches(before, after, scratch))
            )
            return write_report("broken_constraints", audit_df.filter("failures > 0"))

    write_months = partial(
        write_report, "restated_months", restated_months(Star(before.read), star)
    )
    restatement = Restatement(*run_concurrently(spark, [write_months, write_audit]))
    draft.commit()
    for name, failures in restatement.broken_constraints.collect():
        log.warning("%s fails %d times", name, failures)
    return restatement
