"""Tests that compare each built-in query with its DuckDB reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr

from lotwise.cli import named_queries
from lotwise.plans.publish import REPORT_MODULES
from lotwise.queries import sheets, streams, warehouse
from lotwise.queries.statements import build_statement
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)

QUERIES = named_queries()


@pytest.fixture(scope="module", params=["small_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, folder, request) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), connect(folder), name)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in dict.fromkeys(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, id_column, is_new, expected",
    [
        (warehouse.create_warehouse, "target_id", "is_new", "targets_without_new_ids"),
        (
            warehouse.merge_product_dimension,
            "product_id",
            "is_new",
            "products_without_new_ids",
        ),
        (
            warehouse.merge_machine_dimension,
            "machine_id",
            "is_new",
            "machines_without_new_ids",
        ),
        (
            warehouse.merge_job_orders,
            "jo_id",
            "action = 'inserted'",
            "job_orders_without_new_ids",
        ),
    ],
)
def test_merge_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, folder, query, id_column, is_new, expected
):
    merged_df = query(spark, folder)
    ids = [row_id for (row_id,) in collect_rows(merged_df, id_column)]
    assert None not in ids and len(set(ids)) == len(ids)
    masked_df = merged_df.withColumn(
        id_column, expr(f"if({is_new}, NULL, {id_column})")
    )
    assert_matches_sql(masked_df, connect(folder), expected)


@pytest.mark.parametrize(
    "query, wording, expected",
    [
        (sheets.gate_findings, "detail", "gate_findings_without_detail"),
        (warehouse.quarantined_rows, "reason", "quarantined_rows_without_reason"),
    ],
)
def test_validation_reports_list_expected_rows(
    spark, awkward_folder, query, wording, expected
):
    violations_df = query(spark, awkward_folder).dropna(subset=wording)
    assert_matches_sql(violations_df.drop(wording), connect(awkward_folder), expected)


def test_loading_edge_case_sheets_violates_no_constraints(spark, awkward_folder):
    failures = dict(collect_rows(warehouse.audit_loaded_rows(spark, awkward_folder)))
    assert failures == dict.fromkeys(
        dict(collect_rows(warehouse.audit_constraints(spark, awkward_folder))), 0
    )


def test_workbook_ingestion_round_trips_source_sheet(spark, awkward_folder):
    assert_matches_sql(
        sheets.ingest_workbooks(spark, awkward_folder),
        connect(awkward_folder),
        "ingest_sheet_exports",
    )


def test_workbook_stream_returns_latest_job_orders_from_source_sheet(
    spark, awkward_folder
):
    latest_df = streams.stream_workbook_job_orders(spark, awkward_folder)
    assert_matches_sql(latest_df, connect(awkward_folder), "stream_latest_job_orders")


def test_corrupt_files_are_listed_as_unreadable(spark, awkward_folder):
    unreadable_df = sheets.unreadable_workbooks(spark, awkward_folder).select(
        "source_file"
    )
    assert_same_rows(
        unreadable_df, [("~$big.xlsx",), ("cut short.xlsx",), ("nothing.xlsx",)]
    )


def loaded_fact_rows(connection) -> list[tuple]:
    loaded_runs = connection.sql(build_statement("loaded_runs")).filter(
        "mode = 'by file'"
    )
    return loaded_runs.select("* EXCLUDE (mode, yield_source, is_overage)").fetchall()


@pytest.mark.parametrize(
    "name",
    [
        *(
            "ingest_workbooks",
            "ingest_sheet_exports",
            "cluster_generic_spellings",
            "load_workbooks_to_star",
        ),
        *(
            "sheet_to_loss_report",
            "correct_production_fact",
            "dashboard_cube",
            "daily_work_in_progress",
        ),
        *(
            "concentration_pareto",
            "yield_control_signals",
            "trimmed_control_limits",
            "machine_product_yield_effects",
        ),
        *(
            "forecast_lead_time",
            "predict_low_yield",
            "forecast_generic_demand",
            "stream_sla_breaches",
        ),
        *(
            "cleaning_audit_trail",
            "load_and_restate_months",
            "publish_management_findings",
            "ingredient_demand",
        ),
        *(
            "dedupe_batch_rows",
            "suggest_generic_corrections",
            "stream_load_workbooks",
            "load_and_refresh_reports",
        ),
        *(
            "machine_idle_periods",
            "publish_anonymized_warehouse",
            "rewrite_cost_by_month",
            "bucketed_stage_loss",
        ),
        *("stream_ingest_exports", "stream_workbook_job_orders"),
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_folder, name):
    assert collect_rows(QUERIES[name](spark, empty_folder)) == []
