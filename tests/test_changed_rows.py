"""Tests for diffing warehouse snapshots when a few corrections caused every file to be rewritten."""

import pytest

from lotwise.schemas import FACT
from lotwise.sources.changes import changed_rows
from tests.support.compare import collect_rows
from tests.support.large_change import (
    APPENDED,
    CORRECTED,
    STORED,
    open_before_and_after,
    corrected_runs,
)
from tests.support.plans import collect_job_metrics


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory):
    return open_before_and_after(spark, str(tmp_path_factory.mktemp("changed")))


def change_by_output(changes_df) -> dict[int, int]:
    return dict(collect_rows(changes_df.groupBy("actual_output_units").sum("change")))


def test_unchanged_rows_are_not_shuffled(spark, states):
    def check_diff() -> None:
        assert change_by_output(changed_rows(*states, FACT)) == {
            1: APPENDED - CORRECTED,
            2: CORRECTED,
        }

    assert collect_job_metrics(spark, check_diff).shuffled < STORED / 3


def test_snapshot_diff_is_correct_in_reverse_and_across_multiple_rewrites(
    spark, states
):
    first, second = states
    third = second.begin()
    third.upsert(FACT, corrected_runs(spark, units=3).filter("jo_id = 0"))
    assert change_by_output(changed_rows(second, third, FACT)) == {2: -1, 3: 1}
    assert change_by_output(changed_rows(first, third, FACT)) == {
        1: APPENDED - CORRECTED,
        2: CORRECTED - 1,
        3: 1,
    }
    assert change_by_output(changed_rows(second, first, FACT)) == {
        1: CORRECTED - APPENDED,
        2: -CORRECTED,
    }


def test_detects_corrections_without_scanning_appended_batches(states):
    before, after = states
    changes_df = changed_rows(before, after, FACT, with_appended=False)
    assert change_by_output(changes_df) == {1: -CORRECTED, 2: CORRECTED}
    assert set(changes_df.inputFiles()).isdisjoint(
        after.read(FACT, after.folders(FACT)[-1:]).inputFiles()
    )
