"""Tests for parsing and shuffle behavior when loading a large synthetic sheet."""

import pytest

from lotwise.operators import gate
from lotwise.plans.load import load_delivery
from lotwise.plans.setup import create_warehouse
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import JOB_ORDERS
from lotwise.sources.records import Delivery
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import RecordingScratch
from tests.support.tables import (
    batch,
    make_cleaning_lists,
    make_sheet_df,
    make_star_tables,
    write_folder,
)


@pytest.fixture(scope="module")
def long_sheet(spark):
    """Return a sheet of 3,000 job orders with the first 100 keys duplicated at the end."""
    records = (
        {"jo_number": f"JO-{row % 3000}", "lot_number": str(row)} for row in range(3100)
    )
    return Scratch(spark).keep(make_sheet_df(spark, *records))


def test_validation_parses_sheet_once_and_counts_duplicates(spark, long_sheet):
    validated_df = gate.check_records(
        long_sheet, make_cleaning_lists(spark), scratch := RecordingScratch(spark)
    )
    assert dict(collect_rows(validated_df.groupBy("copies").count())) == {
        1: 2900,
        2: 100,
    }
    assert (
        sum(
            not set(long_sheet.inputFiles()).isdisjoint(df.inputFiles())
            for df in (*scratch.plans, validated_df)
        )
        == 1
    )


def test_upsert_keeps_latest_record_for_existing_duplicate_and_new_job_orders(
    spark, long_sheet, tmp_path
):
    folder = write_folder(tmp_path, **make_star_tables([batch()] * 200))
    initial_snapshot = create_warehouse(spark, str(tmp_path / "warehouse"), folder)
    result = load_delivery(
        initial_snapshot, Delivery(long_sheet), make_cleaning_lists(spark)
    )
    job_orders_df = result.warehouse.read(JOB_ORDERS)
    counts = result.tables[JOB_ORDERS.name].counts
    assert (counts["inserted"], counts["updated"]) == (2800, 200)
    latest_records = [(f"JO-{row % 3000}", str(row)) for row in range(100, 3100)]
    assert_same_rows(job_orders_df.select("jo_number", "lot_number"), latest_records)
    assert (
        initial_snapshot.read(JOB_ORDERS)
        .join(job_orders_df, ["jo_id", "jo_number"], "left_anti")
        .isEmpty()
    )
