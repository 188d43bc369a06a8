"""Tests for per-file row count reconciliation."""

from lotwise.schemas import DECODED_ROWS
from lotwise.sources.records import reconcile
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


def test_reconcile_counts_decoded_rows_with_hash_aggregate(spark, plan_of):
    rows = [
        {"delivered_file": "a", "source_row": row, "jo_number": "J", "lot_number": ""}
        for row in range(3)
    ]
    rows.append({"delivered_file": "b", "problem": "cut"})
    decoded_df = make_df(
        spark, DECODED_ROWS, (row | {"file_format": "csv"} for row in rows)
    )
    files_df = spark.sql(
        "SELECT explode(array('a', 'b')) AS source_file, 1L AS file_size, 1L AS modified_ns"
    )
    statuses_df = reconcile(files_df, decoded_df).select(
        "file_name", "row_count", "filled_cells", "reason"
    )
    first_aggregate = [
        line for line in plan_of(statuses_df).splitlines() if "Aggregate" in line
    ][-1]
    assert "HashAggregate" in first_aggregate
    assert_same_rows(
        statuses_df, [("a", 3, 3, None), ("b", 0, 0, "unreadable csv: cut")]
    )
