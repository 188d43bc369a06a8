"""Tests for selecting the batches changed by a large load so they can be audited."""

from pyspark.sql.functions import lit

from lotwise.runtime.scratch import Scratch
from lotwise.schemas import FACT, JOB_ORDERS
from lotwise.sources.changes import ChangedBatches
from tests.support.compare import assert_same_rows
from tests.support.large_change import (
    APPENDED,
    CORRECTED,
    STORED,
    open_before_and_after,
    numbered_rows,
)
from tests.support.plans import collect_job_metrics


def test_selects_appended_batches_without_shuffle_and_finds_key_conflicts(
    spark, tmp_path
):
    before, after = open_before_and_after(spark, str(tmp_path))
    draft = after.begin()
    new_id = lit(STORED + APPENDED).cast("long")
    for table, existing_id in ((FACT, 1), (JOB_ORDERS, 2)):
        draft.append(
            table,
            numbered_rows(spark.range(existing_id, existing_id + 1), table).withColumn(
                "jo_id", new_id
            ),
        )
    changes = ChangedBatches(before, draft, Scratch(spark))
    assert collect_job_metrics(spark, lambda: changes.after).shuffled < 2 * APPENDED
    assert (
        changes.after.fact.count()
        == changes.after.job_orders.count()
        == CORRECTED + APPENDED + 1
    )
    assert_same_rows(
        changes.after_with_rivals().fact.subtract(changes.after.fact).select("jo_id"),
        [(1,), (2,)],
    )
