"""Tests for data skipping, file rewrites on small loads, and shuffles in per-batch measures, using synthetic batches."""

import re

import pytest

from lotwise.operators import lookups
from lotwise.operators.lookups import KeyLookup
from lotwise.operators.measures import get_blending_runs
from lotwise.plans import maintenance, setup
from lotwise.plans.backfill import backfill
from lotwise.plans.load import load_delivery
from lotwise.queries import batches, reports
from lotwise.queries.trial import create_temp_warehouse
from lotwise.reports.layout import rewrite_cost_by_month
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_TABLES, FACT, JOB_ORDERS
from lotwise.sources.buckets import bucket_batches, bucketed_star
from lotwise.sources.changes import changed_rows
from lotwise.sources.records import Delivery
from lotwise.sources.snapshots import Snapshot
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.plans import rows_scanned, settings
from tests.support.tables import make_cleaning_lists, make_df, make_sheet_df

BATCHES = 64_000
AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 16)
    return isolated_session


@pytest.fixture(scope="module")
def half_a_year(session):
    """Return six months of batches whose dates are uncorrelated with job order number and sheet position."""
    base_df = make_sheet_df(session, {}).selectExpr(
        "* EXCEPT (source_row)", f"explode(sequence(1L, {BATCHES}L)) AS source_row"
    )
    sheet_df = base_df.selectExpr(
        "* EXCEPT (jo_number, compounding_date)",
        "sha1(string(source_row)) AS jo_number",
        "string(date_add(DATE'2026-01-01', int(source_row % 181))) AS compounding_date",
    )
    return Scratch(session).keep(sheet_df)


@pytest.fixture(scope="module")
def history(session, half_a_year, tmp_path_factory) -> dict[str, Snapshot]:
    """Return the snapshots after a backfill and after each subsequent correction or compaction."""

    def load_corrections(snapshot: Snapshot, date_pattern: str, limit: int) -> Snapshot:
        original_df = (
            half_a_year.filter(f"compounding_date LIKE '{date_pattern}'")
            .orderBy("source_row")
            .limit(limit)
        )
        corrected_df = original_df.replace(
            {"0.99": "0.5", "1000": "2000"}, subset=["compounding_yield", "batch_size"]
        )
        result = load_delivery(
            snapshot, Delivery(corrected_df), make_cleaning_lists(session)
        )
        assert result.tables[FACT.name].counts["updated"] == 5 * corrected_df.count()
        return result.warehouse

    location = str(tmp_path_factory.mktemp("clustered"))
    snapshots = {
        "backfill": backfill(
            Delivery(half_a_year), location, make_cleaning_lists(session)
        ).warehouse
    }
    snapshots["one day"] = load_corrections(snapshots["backfill"], "2026-03-10", 60)
    snapshots["compacted"] = setup.compact_warehouse(snapshots["one day"], BATCH_TABLES)
    snapshots["one month"] = load_corrections(
        snapshots["compacted"], "2026-01-%", BATCHES
    )
    return snapshots


def fraction_of_files_replaced(before: Snapshot, after: Snapshot, table) -> float:
    files = set(before.read(table).inputFiles())
    assert (
        len(files) == (80 if table is FACT else 16)
        and before.read(table).count() == after.read(table).count()
    )
    return len(files - set(after.read(table).inputFiles())) / len(files)


@pytest.mark.parametrize("table", BATCH_TABLES, ids=lambda table: table.name)
def test_day_and_month_corrections_rewrite_few_files_even_after_compaction(
    history, table
):
    assert (
        0
        < fraction_of_files_replaced(history["backfill"], history["one day"], table)
        <= 2 / 16
    )
    assert (
        0
        < fraction_of_files_replaced(history["compacted"], history["one month"], table)
        < 1 / 4
    )


def test_layout_report_predicts_files_rewritten_by_month_of_corrections(history):
    costs = collect_rows(
        rewrite_cost_by_month(history["compacted"]), "month", "fact_rows", "files"
    )
    assert sum(row_count for _, row_count, _ in costs) == 5 * BATCHES
    assert costs[0][::2] == (
        "2026-01",
        80
        * fraction_of_files_replaced(history["compacted"], history["one month"], FACT),
    )


def test_rewritten_files_stay_clustered_by_date(history):
    first_week_df = get_blending_runs(
        history["one month"].read(FACT, with_files=True)
    ).filter("date_id < 20260108")
    assert len(set(collect_rows(first_week_df, "stored_in"))) <= 5


def test_changed_rows_returns_only_corrections_and_skips_unchanged_files(history):
    changed_df = changed_rows(history["backfill"], history["one day"], FACT)
    assert dict(collect_rows(changed_df.groupBy("batch_size").sum("change"))) == {
        1000: -300,
        2000: 300,
    }
    assert (
        len(
            set(changed_df.inputFiles())
            & set(history["backfill"].read(FACT).inputFiles())
        )
        <= 10
    )
    assert changed_rows(history["one day"], history["compacted"], FACT).isEmpty()


@pytest.mark.parametrize("state", ["backfill", "one month"])
def test_small_load_scans_small_fraction_of_existing_rows(
    session, half_a_year, history, state
):
    job_orders_df, fact_df = map(history[state].read, BATCH_TABLES)
    jo_numbers = collect_rows(
        half_a_year.filter("compounding_date = '2026-05-20'").limit(60), "jo_number"
    )
    new_keys_df = make_df(
        session, JOB_ORDERS, ({"jo_number": number[::-1]} for (number,) in jo_numbers)
    ).select("jo_number")
    keys_df = new_keys_df.union(
        make_df(session, JOB_ORDERS, ({"jo_number": n} for (n,) in jo_numbers)).select(
            "jo_number"
        )
    )
    with settings(session, AQE_DISABLED):
        matched_df = KeyLookup(keys_df).rows_in(job_orders_df)
        runs_df = KeyLookup(Scratch(session).keep(matched_df.select("jo_id"))).rows_in(
            fact_df
        )
        assert (matched_df.count(), runs_df.count()) == (60, 300)
        assert (
            rows_scanned(matched_df) < BATCHES / 7
            and rows_scanned(runs_df) < 5 * BATCHES / 7
        )
        assert rows_scanned(KeyLookup(new_keys_df).rows_in(job_orders_df)) == len(
            jo_numbers
        ), "only the keys themselves are read"


@pytest.fixture(scope="module")
def amendments(session, half_a_year):
    """Return 60 existing batches from one day with a new lot and yield, plus two new batches in descending date order."""
    existing_df = (
        half_a_year.filter("compounding_date = '2026-04-02'")
        .orderBy("source_row")
        .limit(60)
    )
    new_df = make_sheet_df(
        session,
        *(
            {"jo_number": f"N{day % 2}", "compounding_date": f"2026-07-0{day}"}
            for day in (2, 1)
        ),
    )
    return Scratch(session).keep(
        existing_df.replace({"L1": "L2", "0.99": "0.5"}).unionByName(new_df)
    )


def test_small_job_order_merge_rewrites_few_files_and_is_idempotent(
    session, history, amendments
):
    before = Snapshot.open(session, history["backfill"].root)
    name_corrections = make_cleaning_lists(session).corrections
    first = maintenance.merge_job_orders(before, amendments, name_corrections)
    assert (first.counts["updated"], first.counts["inserted"]) == (60, 2)
    old_df = before.read(JOB_ORDERS)
    new_df = first.warehouse.read(JOB_ORDERS)
    assert 0 < len(set(old_df.inputFiles()) - set(new_df.inputFiles())) <= 2
    assert dict(collect_rows(new_df.groupBy("lot_number").count())) == {
        "L1": BATCHES - 58,
        "L2": 60,
    }
    inserted_df = new_df.drop("lot_number").exceptAll(old_df.drop("lot_number"))
    assert [
        number for _, number in sorted(collect_rows(inserted_df, "jo_id", "jo_number"))
    ] == ["N1", "N0"]

    second = maintenance.merge_job_orders(first.warehouse, amendments, name_corrections)
    assert second.counts["unchanged"] == 62 and second.rows.isEmpty()
    assert second.warehouse.folders(JOB_ORDERS) == first.warehouse.folders(JOB_ORDERS)


def test_small_correction_sheet_scans_few_rows_and_rewrites_few_files(
    session, history, amendments
):
    before = Snapshot.open(session, history["backfill"].root)
    corrections_df = amendments.replace(["N0", "N1"], "unknown")
    with settings(session, AQE_DISABLED):
        skipped_df = maintenance.find_skipped_corrections(
            before, Delivery(corrections_df)
        )
        assert rows_scanned(skipped_df) < BATCHES / 7
        assert_same_rows(skipped_df.select("jo_number"), [("unknown",)] * 2)
    result = maintenance.correct_fact(before, corrections_df)
    assert collect_rows(result.rows.groupBy("stage").count()) == [("dry_blending", 60)]
    assert (
        0
        < len(
            set(before.read(FACT).inputFiles())
            - set(result.warehouse.read(FACT).inputFiles())
        )
        <= 2
    )


@pytest.mark.parametrize("most", [3, 10_000])
def test_key_lookup_matches_semi_join_for_edge_case_keys(spark, monkeypatch, most):
    monkeypatch.setattr(lookups, "MOST_TEXTS", most)
    monkeypatch.setattr(lookups, "MOST_STRETCHES", most)
    ids = [-(2**63), 2**63 - 1, *(number**5 for number in range(-100, 100))]
    jo_numbers = ["", "'", "\\", "é😀", "${x}", "a\0\n", *map(str, ids)]
    rows = [
        {"jo_id": jo_id, "jo_number": jo_number}
        for jo_id, jo_number in zip(ids, jo_numbers)
    ]
    table_df = Scratch(spark).keep(make_df(spark, JOB_ORDERS, [*rows, {}]))
    expected = rows[:6] + rows[6::2]
    for column in ("jo_id", "jo_number"):
        keys_df = make_df(spark, JOB_ORDERS, [*expected, *expected, {}]).select(column)
        assert_same_rows(
            KeyLookup(keys_df).rows_in(table_df).select(column),
            [(row[column],) for row in expected],
        )
        assert KeyLookup(keys_df.limit(0)).rows_in(table_df).isEmpty()


def test_bucketed_copy_avoids_shuffle_on_jo_id_even_when_missing_from_catalog(
    spark, awkward_folder, tmp_path, plan_of
):
    warehouse = setup.create_warehouse(
        spark, str(tmp_path / "plant's é"), awkward_folder
    )
    existing_tables = set(collect_rows(spark.sql("SHOW TABLES"), "tableName"))
    bucket_batches(warehouse, buckets=3)
    for (name,) in (
        set(collect_rows(spark.sql("SHOW TABLES"), "tableName")) - existing_tables
    ):
        spark.sql(f"DROP TABLE {name}")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in plan_of(
            batches.batch_stage_loss(spark, warehouse.root)
        )
        for query in (
            batches.batch_stage_loss,
            batches.batch_final_output,
            reports.yield_underperformers,
        ):
            assert not re.search(
                r"Exchange hashpartitioning\(jo_id",
                plan_of(result_df := query(spark, warehouse.root)),
            )
            assert_matches_sql(result_df, connect(awkward_folder), query.__name__)
    assert_matches_sql(
        batches.batch_lead_time(spark, warehouse.root),
        connect(awkward_folder),
        "batch_lead_time",
    )


def test_stale_bucketed_copy_is_ignored(spark, small_folder):
    bucket_batches(warehouse := create_temp_warehouse(spark, small_folder))
    count_before = batches.batch_stage_loss(spark, warehouse.root).count()
    after_load = load_delivery(
        warehouse, Delivery(make_sheet_df(spark, {})), make_cleaning_lists(spark)
    ).warehouse
    assert bucketed_star(warehouse) and not bucketed_star(after_load)
    assert batches.batch_stage_loss(spark, warehouse.root).count() == count_before + 1
