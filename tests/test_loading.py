"""Tests for how loads, backfills and maintenance jobs change a warehouse between snapshots."""

from datetime import date
from decimal import Decimal

import pytest

from lotwise.operators import audit
from lotwise.operators.dimensions import build_date_dimension
from lotwise.operators.targets import standard_targets
from lotwise.plans import maintenance, setup
from lotwise.plans.backfill import backfill
from lotwise.plans.load import load_batches, load_delivery
from lotwise.plans.recovery import count_changed_ids
from lotwise.plans.refresh import IntegrityError
from lotwise.schemas import (
    BATCH_SHEET,
    CALENDAR,
    FACT,
    JOB_ORDERS,
    LOAD_LOG,
    MACHINES,
    PRODUCTS,
    STAR_TABLES,
    TARGETS,
)
from lotwise.sources.records import Delivery
from lotwise.sources.tables import read_table
from lotwise.sources.warehouse import open_warehouse, run_sql
from lotwise.star import Star
from tests.support.compare import assert_same_rows, connect, collect_rows
from tests.support.tables import (
    batch,
    make_cleaning_lists,
    make_df,
    run,
    make_sheet_df,
    make_star,
    make_star_tables,
    write_folder,
)

SHEETS = (
    {"lot_number": None, "coating_machine": "press a"},
    {"jo_number": "JO-8", "product_name": "BETA (LAYER 1)", "blender": "Drum 8"},
    {"jo_number": "JO-8", "product_name": "BETA (LAYER 2)", "compression_yield": None},
    {"jo_number": "JO-9", "source_file": "b.xlsx", "granulator": "see logbook"},
    {
        "jo_number": "JO-2",
        "source_file": "c.xlsx",
        "product_name": "REFUSED",
        "blender": "Drum refused",
    },
    {"jo_number": "JO-7", "source_file": "c.xlsx", "compounding_date": "2031-01-01"},
)


def stored_tables() -> dict[str, list[dict]]:
    """Build tables for two batches run on a now-inactive press. The first batch has no encapsulation row."""
    tables = make_star_tables(
        [batch(compression=run(20250301, "0.9", 900, "PRESS A"))] * 2
    )
    tables["dim_machine"][0]["is_active"] = False
    tables["dim_job_order"][0]["lot_number"] = "OLD"
    del tables["fact_batch_production"][4]
    return tables


def new_warehouse(spark, folder, **overrides):
    return setup.create_warehouse(
        spark,
        str(folder / "warehouse"),
        write_folder(folder, **stored_tables() | overrides),
    )


def assert_same_tables(actual, expected, tables=STAR_TABLES):
    for table in tables:
        assert_same_rows(actual.read(table), collect_rows(expected.read(table)))


@pytest.fixture(scope="module")
def before(spark, tmp_path_factory):
    return new_warehouse(spark, tmp_path_factory.mktemp("stored"))


@pytest.fixture(scope="module")
def loaded(spark, before):
    return load_delivery(
        before, Delivery(make_sheet_df(spark, *SHEETS)), make_cleaning_lists(spark)
    )


def test_load_reports_row_counts_per_table(loaded):
    assert collect_rows(loaded.table_counts()) == [
        ("dim_product", 3, 2, 0, 1, 0),
        ("dim_machine", 3, 2, 0, 0, 1),
        ("dim_date", 2922, 2922, 0, 0, 0),
        ("dim_job_order", 3, 2, 1, 0, 0),
        ("fact_batch_production", 15, 11, 4, 0, 0),
    ]


def test_reloading_batch_from_new_file_updates_only_lineage(spark, tmp_path):
    warehouse = load_delivery(
        new_warehouse(spark, tmp_path),
        Delivery(make_sheet_df(spark, {})),
        make_cleaning_lists(spark),
    ).warehouse
    result = load_delivery(
        warehouse,
        Delivery(make_sheet_df(spark, {"source_file": "b.xlsx"})),
        make_cleaning_lists(spark),
    )
    counts = collect_rows(result.table_counts(), "updated", "unchanged", "lineage_only")
    assert counts[2:] == [(0, 2922, 0), (0, 0, 1), (0, 0, 5)]
    assert (
        collect_rows(result.warehouse.read(FACT).filter("jo_id = 1"), "source_file")
        == [("b.xlsx",)] * 5
    )
    assert result.warehouse.folders(CALENDAR) == warehouse.folders(CALENDAR)


def test_rejected_file_is_logged_and_not_loaded(before, loaded):
    assert loaded.refused_files == 1
    assert_same_rows(
        loaded.warehouse.read(LOAD_LOG).select("source_file", "reason"),
        [("a.xlsx", None), ("b.xlsx", None), ("c.xlsx", "breaking_rules: 1")],
    )
    assert_same_rows(
        loaded.warehouse.read(FACT).filter("jo_id = 2"),
        collect_rows(before.read(FACT).filter("jo_id = 2")),
    )


def test_fact_keeps_last_layer_and_product_dimension_keeps_both(spark, loaded):
    query = """
        SELECT product_name, yield_pct, yield_source FROM fact_batch_production JOIN dim_product USING (product_id)
        WHERE stage = 'compression' AND product_name LIKE 'BETA%'
    """
    assert collect_rows(run_sql(spark, loaded.warehouse.root, query)) == [
        ("BETA (LAYER 2)", Decimal("0.98"), "DERIVED")
    ]
    assert (
        loaded.warehouse.read(PRODUCTS).filter("product_name LIKE 'BETA%'").count() == 2
    )


def test_upsert_preserves_id_created_at_and_active_flag(before, loaded):
    after = loaded.warehouse
    assert [count_changed_ids(table, before, after) for table in STAR_TABLES] == [0] * 6
    assert collect_rows(
        after.read(JOB_ORDERS).filter("jo_id = 1"), "lot_number", "created_at"
    ) == [(None, None)]
    assert_same_rows(
        after.read(MACHINES).selectExpr(
            "machine_name", "machine_type", "is_active", "created_at IS NULL"
        ),
        [
            ("PRESS A", "tabletting", False, True),
            *((name, "blender", True, False) for name in ("Drum 1", "Drum 8")),
        ],
    )


def test_loaded_warehouse_satisfies_all_constraints(loaded):
    assert (
        collect_rows(
            audit.audit_constraints(Star(loaded.warehouse.read)).filter("failures > 0")
        )
        == []
    )
    assert collect_rows(
        loaded.warehouse.read(FACT), "count(*)", "count(DISTINCT jo_id)"
    ) == [(20, 4)]


def test_reload_and_compaction_leave_rows_unchanged(spark, loaded):
    reloaded = load_delivery(
        loaded.warehouse,
        Delivery(make_sheet_df(spark, *SHEETS)),
        make_cleaning_lists(spark),
    ).warehouse
    assert reloaded.folders(FACT) == loaded.warehouse.folders(FACT)
    compacted = setup.compact_warehouse(reloaded)
    assert len(compacted.folders(FACT)) == 1
    assert_same_tables(compacted, loaded.warehouse, [*STAR_TABLES, LOAD_LOG])


def test_detects_changed_surrogate_key(spark, tmp_path):
    warehouse = new_warehouse(spark, tmp_path)
    draft = warehouse.begin()
    draft.replace(JOB_ORDERS, warehouse.read(JOB_ORDERS).replace(2, 5, "jo_id"))
    assert count_changed_ids(JOB_ORDERS, warehouse, draft) == 1


def test_load_raises_if_source_or_warehouse_is_missing(spark, tmp_path):
    warehouse = new_warehouse(spark, tmp_path)
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError, match="batch records"):
        load_batches(spark, missing_path, warehouse.root, make_cleaning_lists(spark))
    with pytest.raises(FileNotFoundError, match="warehouse"):
        load_batches(spark, str(tmp_path), missing_path, make_cleaning_lists(spark))
    assert open_warehouse(spark, warehouse.root).version == warehouse.version


def test_only_rows_quarantined_for_raw_values_are_excluded_from_imputation_and_deduplication(
    spark, tmp_path
):
    sheet_df = make_sheet_df(
        spark,
        {},
        {"compression_yield": "0.5", "batch_size": "0"},
        {"jo_number": "JO-2", "compression_yield": None, "compression_units": None},
        {"jo_number": "JO-3", "compression_yield": None, "compression_units": "1501"},
    )
    result = backfill(Delivery(sheet_df), str(tmp_path), make_cleaning_lists(spark))
    quarantined_df = result.quarantine.select("source_row", "reason")
    assert_same_rows(
        quarantined_df, [(3, "batch_size: range"), (5, "compression_yield: range")]
    )
    compression_df = (
        result.warehouse.read(FACT)
        .filter("stage = 'compression'")
        .select("yield_pct", "yield_source")
    )
    assert_same_rows(
        compression_df, [(Decimal("0.98"), "RECORDED"), (Decimal("1.2405"), "IMPUTED")]
    )


def test_backfill_quarantines_names_too_long_after_cleaning(spark, tmp_path):
    too_long = [
        {"jo_number": "JO-2", "compression_machine": "ß" * 200},
        {"jo_number": "JO-3", "generic_name": "B"},
    ]
    result = backfill(
        Delivery(make_sheet_df(spark, {}, *too_long)),
        str(tmp_path),
        make_cleaning_lists(spark, {"B": "B" * 256}),
    )
    quarantined_df = result.quarantine.select("jo_number", "reason")
    assert_same_rows(
        quarantined_df,
        [("JO-2", "compression_machine: length"), ("JO-3", "generic_name: length")],
    )
    assert collect_rows(result.warehouse.read(JOB_ORDERS), "jo_number") == [("JO-1",)]


def test_backfill_with_foreign_key_violations_is_not_committed(spark, tmp_path):
    warehouse = new_warehouse(spark, tmp_path, dim_job_order=[])
    with pytest.raises(IntegrityError, match="in dim_job_order"):
        backfill(
            Delivery(make_sheet_df(spark, {})),
            warehouse.root,
            make_cleaning_lists(spark),
        )
    assert open_warehouse(spark, warehouse.root).version == warehouse.version


def test_create_warehouse_and_add_targets_are_idempotent(spark, tmp_path):
    targets_df = standard_targets(spark, date(2025, 7, 1))
    first = maintenance.add_targets(new_warehouse(spark, tmp_path), targets_df)
    second = maintenance.add_targets(
        setup.create_warehouse(spark, first.warehouse.root), targets_df
    )
    assert (first.counts["inserted"], second.counts["inserted"]) == (21, 0)
    assert second.warehouse.table_names() == sorted(table.name for table in STAR_TABLES)
    assert_same_tables(second.warehouse, first.warehouse, [TARGETS, FACT])


def test_invalid_targets_are_rejected(spark, tmp_path):
    warehouse = new_warehouse(spark, tmp_path)
    targets_df = standard_targets(spark, date(2025, 7, 1))
    with pytest.raises(ValueError, match="offered twice"):
        maintenance.add_targets(warehouse, targets_df.union(targets_df))
    with pytest.raises(ValueError, match="stage: enum"):
        maintenance.add_targets(warehouse, targets_df.replace("coating", "polishing"))


def test_extend_calendar_inserts_only_missing_dates(spark, tmp_path):
    draft = maintenance.extend_calendar(
        new_warehouse(spark, tmp_path)
    ).warehouse.begin()
    draft.replace(CALENDAR, draft.read(CALENDAR).filter("year <> 2025"))
    result = maintenance.extend_calendar(draft.commit())
    assert result.counts == {
        "inserted": 365,
        "updated": 0,
        "unchanged": 2557,
        "lineage_only": 0,
    }
    assert collect_rows(
        result.warehouse.read(CALENDAR).filter("date_id = 20251229")
    ) == [
        (20251229, date(2025, 12, 29), 2025, 4, 12, "December", 1, 1, "Monday", False)
    ]


def test_correct_fact_upserts_stages_and_is_idempotent(spark, tmp_path):
    corrections_df = make_sheet_df(
        spark, {"batch_size": "5", "compression_yield": None}, {"jo_number": "JO-9"}
    )
    result = maintenance.correct_fact(new_warehouse(spark, tmp_path), corrections_df)
    assert_same_rows(
        result.rows.selectExpr(
            "stage",
            "action",
            "fact_id <= 10",
            "batch_size",
            "previous.yield_pct",
            "yield_pct",
        ),
        [
            ("wet_granulation", "updated", True, 1000, None, None),
            ("dry_blending", "updated", True, 1000, None, Decimal("0.99")),
            ("compression", "updated", True, 1000, Decimal("0.9"), None),
            ("encapsulation", "inserted", False, 1000, None, None),
        ],
    )
    assert result.warehouse.read(FACT).count() == 10
    assert maintenance.correct_fact(result.warehouse, corrections_df).rows.isEmpty()


def test_audits_detect_all_injected_violations(spark):
    blended_batch = batch(dry_blending=run(20250301, machine="DRUM"))
    tables = make_star_tables([blended_batch] * 3)
    fact = tables["fact_batch_production"]
    job_orders = tables["dim_job_order"]
    fact[2] |= {
        "product_id": 99,
        "machine_id": 99,
        "date_id": 20250230,
        "batch_size": None,
    }
    fact[3] |= {
        "machine_id": 1,
        "actual_output_units": 5,
        "batch_size": 7,
        "yield_pct": Decimal("1.6"),
    }
    fact[9]["jo_id"] = 99
    fact += [
        fact[10],
        fact[10],
        fact[10] | {"stage": "polishing"},
        fact[10] | {"stage": "polishing"},
    ]
    job_orders.append(job_orders[0] | {"jo_id": 4, "product_id": 99})
    star = make_star(spark, **tables)

    checks_failing_twice = {"fact_key", "missing_stage", "size_copy"}
    failures = dict(collect_rows(audit.audit_warehouse(star)))
    assert len(failures) == 12 and failures == {
        name: 2 if name in checks_failing_twice else 1 for name in failures
    }
    assert dict(collect_rows(audit.audit_constraints(star).filter("failures > 0"))) == {
        "dim_job_order(jo_number): unique": 1,
        "dim_job_order(product_id): in dim_product": 1,
        "fact_batch_production(fact_id): unique": 1,
        "fact_batch_production(jo_id, stage): unique": 2,
        "fact_batch_production(jo_id): in dim_job_order": 1,
        "fact_batch_production(product_id): in dim_product": 1,
        "fact_batch_production(machine_id): in dim_machine": 1,
        "fact_batch_production(date_id): in dim_date": 1,
        "fact_batch_production(yield_pct): range": 1,
        "fact_batch_production(stage): enum": 2,
    }


def test_audit_checks_date_dimension_surrogate_keys_and_file_name_length(spark):
    tables = make_star_tables([batch(dry_blending=run(machine="DRUM"))])
    date_rows = tables[CALENDAR.name] = (
        build_date_dimension(spark).limit(4).toArrow().to_pylist()
    )
    date_rows[0] |= {
        "month": 13,
        "quarter": 9,
        "day_of_week": 0,
        "month_name": "x" * 11,
        "day_name": "x" * 11,
    }
    date_rows[1] |= {
        "full_date": date_rows[2]["full_date"],
        "month": 12,
        "quarter": 4,
        "day_of_week": 7,
        "day_name": "x" * 10,
    }
    date_rows[3] = {}
    tables[FACT.name][0] |= {"fact_id": None, "source_file": "x" * 256}
    tables[FACT.name][1] |= {"source_file": "x" * 255}
    tables[TARGETS.name] = (
        standard_targets(spark, date(2025, 7, 1)).limit(1).toArrow().to_pylist()
    )
    for table in (PRODUCTS, MACHINES, JOB_ORDERS):
        tables[table.name].append(
            tables[table.name][0] | {table.id_column: None, table.key[0]: "WITHOUT ID"}
        )

    audit_df = audit.audit_constraints(
        Star(lambda table: make_df(spark, table, tables[table.name]))
    )
    expected = [
        *(f"dim_date({column}): missing" for column in CALENDAR.schema.names),
        *(
            f"dim_date({column}): range"
            for column in ("quarter", "month", "day_of_week")
        ),
        *(f"dim_date({column}): length" for column in ("month_name", "day_name")),
        "dim_date(full_date): unique",
        "fact_batch_production(source_file): length",
        *(
            f"{table.name}({table.id_column}): missing"
            for table in STAR_TABLES
            if table.id_column
        ),
    ]
    assert dict(collect_rows(audit_df.filter("failures > 0"))) == dict.fromkeys(
        expected, 1
    )
