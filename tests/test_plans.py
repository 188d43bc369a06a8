"""Physical plan tests for the optimizations that let jobs scale to large and skewed tables."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame, Observation

from lotwise.cli import named_queries
from lotwise.operators import audit, cleaning, dedupe, gate, quality
from lotwise.operators.quarantine import quarantine_invalid_records
from lotwise.plans import setup
from lotwise.plans.load import load_delivery
from lotwise.plans.publish import REPORT_MODULES
from lotwise.queries import batches, reports
from lotwise.queries.trial import create_temp_warehouse
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_KEY, BATCH_SHEET, FACT, JOB_ORDERS
from lotwise.sources.records import Delivery
from lotwise.sources.snapshots import Draft
from lotwise.sources.tables import read_cleaning_lists, read_table
from lotwise.sources.warehouse import open_star
from lotwise.star import Star
from tests.support.plans import (
    LARGE_DATA_SETTINGS,
    RecordingScratch,
    rows_scanned,
    settings,
)
from tests.support.tables import make_cleaning_lists, make_sheet_df

# HotSpot does not JIT-compile methods above this bytecode size, so they run interpreted.
MAX_COMPILED_BYTES = 8000

WRITING_REPORTS = (
    reports.dashboard_cube,
    reports.publish_report_modules,
    reports.publish_management_findings,
)
LAZY_REPORTS = [
    query
    for query in named_queries().values()
    if query.__module__ in (reports.__name__, batches.__name__)
    and query not in WRITING_REPORTS
]


@pytest.fixture(scope="module")
def skewed_sheet(spark) -> DataFrame:
    """Return a sheet where a third of the rows share one batch key and file, and every second row has a null yield."""
    group_expr = "if(source_row % 3 = 0, 0, source_row)"
    base_df = make_sheet_df(spark, {}).selectExpr(
        "* EXCEPT (source_row)", "explode(sequence(1L, 30000L)) AS source_row"
    )
    skewed_df = base_df.repartition(6, "source_row").selectExpr(
        "* EXCEPT (source_file, jo_number, lot_number, compression_yield, compression_units)",
        f"string({group_expr} DIV 50) AS source_file",
        f"string({group_expr} DIV 4) AS jo_number",
        "if(source_row % 2 = 0, '0.98', NULL) AS compression_yield",
        "string(NULL) AS compression_units",
        "sha1(string(source_row)) AS lot_number",
    )
    return Scratch(spark).keep(skewed_df)


@pytest.mark.parametrize("query", LAZY_REPORTS, ids=lambda query: query.__name__)
def test_report_avoids_python_udfs_and_forced_broadcasts(
    spark, small_folder, plan_of, query
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = plan_of(query(spark, small_folder))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|Broadcast", plan)
    assert "created_at" not in plan


def test_yearly_report_prunes_stage_partitions_and_pushes_down_date_filters(
    spark, small_folder, tmp_path, plan_of
):
    setup.compact_warehouse(
        setup.create_warehouse(spark, str(tmp_path), small_folder), [FACT]
    )
    plan = plan_of(reports.monthly_batch_count(spark, str(tmp_path)), "formatted")
    assert re.search(r"PartitionFilters: .*stage#\d+ = dry_blending", plan)
    assert (
        "GreaterThanOrEqual(date_id,20250101), LessThanOrEqual(date_id,20251231)"
        in plan
    )
    assert "ReadSchema: struct<date_id:int>" in plan


@pytest.mark.parametrize("module, passes", [(1, 2), (5, 1), (7, 2)])
def test_reports_in_module_share_fact_scans(spark, small_folder, module, passes):
    scratch = RecordingScratch(spark)
    star = Star(open_star(spark, small_folder).read, scratch.keep)
    results = [report(star) for report in REPORT_MODULES[module]]
    fact_files = set(star.fact.inputFiles())
    assert (
        sum(
            not fact_files.isdisjoint(df.inputFiles())
            for df in (*scratch.plans, *results)
        )
        == passes
    )


def test_standalone_yield_trend_has_no_joins_and_pushes_down_year_filter(
    spark, small_folder, plan_of
):
    plan = plan_of(reports.monthly_yield_trend(spark, small_folder), "formatted")
    assert "Join" not in plan and "GreaterThanOrEqual(date_id,20250101)" in plan


def test_report_after_corrections_has_no_joins_and_skips_other_years(
    spark, large_folder, plan_of
):
    warehouse = create_temp_warehouse(spark, large_folder)
    for (jo_number,) in warehouse.read(JOB_ORDERS).select("jo_number").take(2):
        result = load_delivery(
            warehouse,
            Delivery(make_sheet_df(spark, {"jo_number": jo_number})),
            make_cleaning_lists(spark),
        )
        warehouse = result.warehouse
        assert result.tables[FACT.name].counts["updated"]
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}):
        report_df = reports.monthly_batch_count(spark, warehouse.root)
        assert not re.search("Join|fact_id", plan_of(report_df))
        assert (
            rows_scanned(report_df)
            < 0.6 * warehouse.read(FACT).filter("stage = 'dry_blending'").count()
        )


@pytest.mark.parametrize(
    "check, scans",
    [
        (audit.audit_warehouse, 2),
        (audit.audit_constraints, 3),
        (partial(audit.audit_constraints, value_rules={}), 3),
    ],
)
def test_audit_scans_fact_at_most_three_times(
    spark, small_folder, plan_of, check, scans
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = plan_of(check(open_star(spark, small_folder)), "formatted")
    assert len(re.findall(f"Location: .*{FACT.name}", plan)) == scans


def test_monthly_loss_pushes_down_year_filter_and_applies_bloom_filters(
    spark, small_folder, plan_of
):
    bloom_filter_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1"
    }
    with settings(spark, LARGE_DATA_SETTINGS | bloom_filter_conf):
        plan = plan_of(reports.monthly_loss(spark, small_folder), "formatted")
    assert re.search(
        r"PushedFilters: .*dry_blending.*GreaterThanOrEqual\(date_id,20250101\)", plan
    )
    assert plan.count("might_contain") == 2


def test_deduplication_collects_metrics_with_single_shuffle(skewed_sheet, plan_of):
    observation = Observation()
    deduplicated_df = dedupe.keep_last_with_metrics(skewed_sheet, observation)
    assert plan_of(deduplicated_df).count("Exchange") == 1
    Scratch(deduplicated_df.sparkSession).keep(deduplicated_df)
    assert observation.get == {
        "rows_before": 30_000,
        "rows_dropped": 22_500,
        "rows_remaining": 7500,
    }


def test_stage_loss_shuffles_fact_and_job_orders_once_each(
    spark, small_folder, plan_of
):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            plan_of(batches.batch_stage_loss(spark, small_folder)).count("Exchange")
            == 2
        )


@pytest.mark.parametrize(
    "broadcast_below, lookup",
    [("10m", "BroadcastHashJoin.*LeftSemi"), ("-1", "might_contain")],
)
def test_load_filters_existing_fact_rows_before_shuffle(
    spark, small_folder, plan_of, monkeypatch, broadcast_below, lookup
):
    plans, original_upsert = {}, Draft.upsert

    def explain_and_upsert(draft, table, rows):
        plans[table.name] = plan_of(rows) if table is FACT else None
        return original_upsert(draft, table, rows)

    monkeypatch.setattr(Draft, "upsert", explain_and_upsert)
    threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_below,
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    with settings(spark, threshold_conf):
        warehouse = create_temp_warehouse(spark, small_folder)
        (imported_jo_number,) = warehouse.read(JOB_ORDERS).select("jo_number").first()
        for jo_number, already_exists in (
            ("JO-1", False),
            ("JO-1", True),
            (imported_jo_number, True),
        ):
            sheet_df = make_sheet_df(spark, {"jo_number": jo_number})
            warehouse = load_delivery(
                warehouse, Delivery(sheet_df), make_cleaning_lists(spark)
            ).warehouse
            plan = plans[FACT.name]
            assert (
                re.search(lookup, plan)
                if already_exists
                else "FileScan parquet [fact_id" not in plan
            ), plan


def test_deduplication_uses_partial_aggregation_before_shuffle(skewed_sheet, plan_of):
    _, before_shuffle = plan_of(dedupe.keep_last(skewed_sheet, BATCH_KEY)).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle


def gaps_of_each_file(rows: DataFrame) -> DataFrame:
    return quality.done_without_yield(cleaning.parse_cells(rows))


def gaps_filled_for_the_gate(rows: DataFrame) -> DataFrame:
    """Return the quality gate's last step, giving each row a unique job order so the file skew survives deduplication."""
    scratch = RecordingScratch(rows.sparkSession)
    unique_df = rows.withColumn("jo_number", rows.source_row.cast("string"))
    gate.check_records(unique_df, make_cleaning_lists(rows.sparkSession), scratch)
    return scratch.plans[-1]


@pytest.mark.parametrize(
    "operator", [dedupe.duplicate_rows, gaps_of_each_file, gaps_filled_for_the_gate]
)
def test_hot_key_joins_use_aqe_skew_handling(spark, skewed_sheet, plan_of, operator):
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = operator(skewed_sheet)
        result_df.collect()
    final_plan, _, _ = plan_of(result_df).partition("== Initial Plan ==")
    joins = re.findall(r"(?:SortMerge|ShuffledHash)Join\S*", final_plan)
    assert joins and all(join.endswith("(skew=true)") for join in joins), final_plan


def test_largest_codegen_methods_stay_below_jit_limit(spark, small_folder, plan_of):
    scratch = RecordingScratch(spark)
    inputs = (
        read_table(spark, small_folder, BATCH_SHEET),
        read_cleaning_lists(spark, small_folder),
        scratch,
    )
    results = [
        cleaning.clean_batches(*inputs),
        gate.check_records(*inputs),
        *quarantine_invalid_records(*inputs),
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = "".join(
            plan_of(df, "codegen") for df in results + scratch.plans
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_COMPILED_BYTES
    )


def test_filtering_parsed_rows_parses_each_cell_once(spark, small_folder, plan_of):
    parsed_df = cleaning.parse_cells(read_table(spark, small_folder, BATCH_SHEET))
    unfiltered_plan, filtered_plan = (
        plan_of(df, "formatted")
        for df in (parsed_df, quality.filter_valid_rows(parsed_df))
    )
    assert filtered_plan.count("RLIKE") == unfiltered_plan.count("RLIKE")
