"""Tests for the shuffle cost of upserting corrections spread across the entire batch history."""

from lotwise.schemas import FACT
from tests.support.compare import collect_rows
from tests.support.large_change import (
    CORRECTED,
    STORED,
    corrected_runs,
    create_large_warehouse,
)
from tests.support.plans import collect_job_metrics


def test_full_rewrite_shuffles_existing_rows_only_once(spark, tmp_path):
    draft = create_large_warehouse(spark, str(tmp_path)).begin()
    assert (
        collect_job_metrics(
            spark, lambda: draft.upsert(FACT, corrected_runs(spark))
        ).shuffled
        < 1.5 * STORED
    )
    assert dict(
        collect_rows(draft.read(FACT).groupBy("actual_output_units").count())
    ) == {
        1: STORED - CORRECTED,
        2: CORRECTED,
    }
