"""Tests that compare incremental totals and audits with a full recomputation and a full audit."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from lotwise.operators.audit import audit_constraints
from lotwise.operators.targets import standard_targets
from lotwise.operators.totals import TOTALS
from lotwise.plans import maintenance, setup, upserts
from lotwise.plans.load import load_delivery, load_incrementally
from lotwise.plans.publish import REPORT_MODULES, publish_reports
from lotwise.plans.refresh import IntegrityError, audit_changes, enable_totals
from lotwise.queries.trial import create_temp_warehouse
from lotwise.reports.findings import management_findings
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_SHEET, FACT, JOB_ORDERS, PRODUCTS
from lotwise.sources.changes import ChangedBatches
from lotwise.sources.records import Delivery
from lotwise.sources.snapshots import Snapshot, read_published
from lotwise.sources.tables import read_cleaning_lists, read_table
from lotwise.sources.warehouse import open_star, open_warehouse
from lotwise.star import Star
from lotwise.summed_star import SummedStar, compute_totals
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import RecordingScratch
from tests.support.tables import (
    batch,
    make_cleaning_lists,
    make_df,
    run,
    make_sheet_df,
    make_star_tables,
    write_folder,
)

REPORTS = [report for module in REPORT_MODULES.values() for report in module]


def assert_totals_are_current(snapshot: Snapshot) -> None:
    for table in TOTALS:
        assert_same_rows(
            snapshot.read(table),
            collect_rows(compute_totals(Star(snapshot.read), table)),
        )


def small_warehouse(spark, folder, tables: dict) -> Snapshot:
    warehouse = setup.create_warehouse(
        spark, str(folder / "warehouse"), write_folder(folder, **tables)
    )
    return maintenance.extend_calendar(warehouse).warehouse


@pytest.fixture(scope="module")
def worked_on(spark, awkward_folder) -> Snapshot:
    """Return a warehouse with totals enabled, after running every type of job that affects reports."""
    sheet_df = read_table(spark, awkward_folder, BATCH_SHEET)
    cleaning_lists = read_cleaning_lists(spark, awkward_folder)
    snapshot = enable_totals(create_temp_warehouse(spark, awkward_folder))
    snapshot = load_incrementally(
        snapshot,
        sheet_df.filter("source_file >= 'week'"),
        cleaning_lists,
        cuts=["week 2"],
    )
    snapshot = maintenance.correct_fact(
        snapshot, sheet_df.filter("source_file < 'week'")
    ).warehouse
    snapshot = maintenance.merge_job_orders(
        snapshot, sheet_df, cleaning_lists.corrections
    ).warehouse
    return maintenance.add_targets(
        snapshot, standard_targets(spark, date(2041, 1, 1))
    ).warehouse


def test_incremental_totals_match_full_recomputation(worked_on):
    assert_totals_are_current(worked_on)


def test_reports_published_from_totals_match_full_recomputation(
    spark, worked_on, tmp_path
):
    def compare(report) -> None:
        published_df = read_published(spark, str(tmp_path), report.__name__)
        recomputed_df = report(Star(worked_on.read))
        assert (
            published_df.dtypes == recomputed_df.dtypes and not published_df.isEmpty()
        ), report.__name__
        assert_same_rows(published_df, collect_rows(recomputed_df))

    publish_reports(spark, worked_on.root, str(tmp_path))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(compare, REPORTS))


def test_findings_without_materialized_totals_scan_fact_twice(
    spark, small_folder, plan_of
):
    scratch = RecordingScratch(spark)
    findings_df = management_findings(
        SummedStar.of(open_star(spark, small_folder), scratch)
    )
    assert (
        sum(
            plan_of(df, "formatted").count(f"{FACT.name}.parquet")
            for df in (*scratch.plans, findings_df)
        )
        == 2
    )


def test_incremental_audit_matches_full_audit_using_only_affected_batches(
    spark, tmp_path
):
    tables = make_star_tables([batch(dry_blending=run(20250301, machine="DRUM"))] * 200)
    before = small_warehouse(spark, tmp_path, tables)
    fact = tables[FACT.name]
    job_orders = tables[JOB_ORDERS.name]
    draft = before.begin()
    draft.replace(JOB_ORDERS, before.read(JOB_ORDERS).filter("jo_id <> 50"))
    invalid_orders = [
        job_orders[0] | {"jo_id": 900, "product_id": 99},
        job_orders[1] | {"jo_number": "SAME ID"},
    ]
    draft.append(JOB_ORDERS, make_df(spark, JOB_ORDERS, invalid_orders))
    invalid_runs = [
        fact[10] | {"fact_id": 9000},
        fact[20] | {"jo_id": 900},
        fact[30]
        | {
            "fact_id": 9001,
            "jo_id": 901,
            "product_id": 99,
            "machine_id": 99,
            "date_id": 20250230,
        },
        fact[40]
        | {
            "fact_id": 9002,
            "jo_id": None,
            "yield_pct": Decimal("1.6"),
            "stage": "polishing",
        },
    ]
    draft.append(FACT, make_df(spark, FACT, invalid_runs))

    changes = ChangedBatches(before, draft, Scratch(spark))
    expected = collect_rows(audit_constraints(Star(draft.read)))
    assert sum(failures > 0 for _, failures in expected) == 12
    assert_same_rows(audit_df := audit_changes(changes), expected)
    assert set(audit_df.inputFiles()).isdisjoint(draft.read(FACT).inputFiles())
    assert changes.after_with_rivals().fact.count() == 5 * 5 + len(invalid_runs)


def test_validated_load_with_duplicate_key_commits_no_rows_or_totals(
    spark, tmp_path, monkeypatch
):
    snapshot = enable_totals(
        small_warehouse(spark, tmp_path, make_star_tables([batch()]))
    )
    original_fact_rows = upserts._fact_rows
    monkeypatch.setattr(
        upserts,
        "_fact_rows",
        lambda *args: original_fact_rows(*args).replace("coating", "compression"),
    )
    with pytest.raises(IntegrityError, match=r"\(jo_id, stage\): unique"):
        load_delivery(
            snapshot,
            Delivery(make_sheet_df(spark, {"jo_number": "JO-2"})),
            make_cleaning_lists(spark),
            check=True,
        )
    assert open_warehouse(spark, snapshot.root).version == snapshot.version
