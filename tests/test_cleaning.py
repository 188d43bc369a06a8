"""Hand-computed test cases for status inference, yield imputation, corrections, deduplication and the quality gate."""

from decimal import Decimal

import pytest

from lotwise.operators import cleaning, dedupe, gate, quality, references
from lotwise.operators.imputation import impute_yields
from lotwise.operators.stages import unpivot_stages
from lotwise.plans.validate import validate_delivery
from lotwise.schemas import BATCH_KEY
from lotwise.sources.records import Delivery
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_cleaning_lists, make_sheet_df

COATED = {"dosage_form": "FILM-COATED TABLET"}
MISSING_YIELD = {"compression_yield": None, "compression_units": None}


def clean_and_collect(spark, raw_df, *columns, within=(), **lists):
    parsed_df = cleaning.parse_cells(raw_df)
    cleaned_df = cleaning.apply_row_level_cleaning(
        parsed_df, make_cleaning_lists(spark, **lists)
    )
    return collect_rows(
        impute_yields(
            cleaned_df, cleaning.compute_yield_means(parsed_df, within), within
        ).orderBy("source_row"),
        *columns
    )


def test_status_uses_first_matching_rule(spark):
    raw_df = make_sheet_df(
        spark,
        {"coating_status": "done"},
        {
            "coating_status": "hold",
            "coating_date": "1/9/2026",
            "dosage_form": "CAPSULE",
        },
        {"coating_status": "n/a"},
        COATED | {"product_name": "BARE"},
        COATED | {"coating_status": "DONE "},
        {"dosage_form": None, "product_name": None},
    )
    assert clean_and_collect(
        spark,
        raw_df,
        "coating_status",
        "encapsulation_status",
        exempt=["BARE", "BARE", None],
    ) == [
        ("DONE", "NOT REQUIRED"),
        ("DONE", "PROCESSED OUTSIDE"),
        ("NOT REQUIRED", "NOT REQUIRED"),
        ("NOT REQUIRED", "NOT REQUIRED"),
        ("PROCESSED OUTSIDE", "NOT REQUIRED"),
        ("PROCESSED OUTSIDE", "PROCESSED OUTSIDE"),
    ]


def test_blank_status_stays_null_when_fill_blank_is_disabled(spark):
    parsed_df = cleaning.parse_cells(
        make_sheet_df(spark, {}, {"compression_status": "ok"})
    )
    status_df = cleaning.infer_stage_status(
        parsed_df, make_cleaning_lists(spark).exemptions, fill_blank=False
    )
    assert_same_rows(status_df.select("compression_status"), [(None,), ("DONE",)])


def test_missing_yields_use_first_available_fallback(spark):
    raw_df = make_sheet_df(
        spark,
        {"compression_yield": "0.98"},
        {"compression_yield": None, "compression_units": "960"},
        MISSING_YIELD,
        {"compression_yield": "0.94", "batch_size": "2000"},
        MISSING_YIELD | {"batch_size": "3000"},
        {"compression_yield": "0.92", "product_name": "B"},
        MISSING_YIELD | {"product_name": "C"},
        MISSING_YIELD | {"product_name": "C", "compression_date": None},
    )
    assert clean_and_collect(
        spark, raw_df, "compression_yield", "compression_source"
    ) == [
        (0.98, "RECORDED"),
        (0.96, "DERIVED"),
        (0.97, "IMPUTED"),
        (0.94, "RECORDED"),
        (0.96, "IMPUTED"),
        (0.92, "RECORDED"),
        (0.95, "IMPUTED"),
        (None, "RECORDED"),
    ]


def test_imputation_does_not_group_by_null_product_or_batch_size(spark):
    null_product = {"product_name": None}
    null_size = {"batch_size": None}
    raw_df = make_sheet_df(
        spark,
        null_product | MISSING_YIELD,
        null_size | MISSING_YIELD,
        null_product | {"compression_yield": "0.4"},
        null_size | {"compression_yield": "0.8"},
        {"compression_yield": "0.9"},
    )
    assert clean_and_collect(spark, raw_df, "compression_yield")[:2] == [
        (0.7,),
        (0.85,),
    ]


def test_imputation_means_can_be_scoped_to_source_file(spark):
    raw_df = make_sheet_df(
        spark, {}, MISSING_YIELD, MISSING_YIELD | {"source_file": "b.xlsx"}
    )
    assert clean_and_collect(
        spark, raw_df, "compression_yield", within=["source_file"]
    ) == [(0.98,), (0.98,), (None,)]


def test_imputed_yields_are_independent_of_row_order(spark):
    yields = [{"compression_yield": str(1 / n)} for n in range(1, 200)]
    ordered_df = make_sheet_df(spark, MISSING_YIELD, *yields)
    reordered_df = make_sheet_df(spark, MISSING_YIELD, *reversed(yields)).repartition(5)
    assert (
        clean_and_collect(spark, ordered_df, "compression_yield")[0]
        == clean_and_collect(spark, reordered_df, "compression_yield")[0]
    )


def test_only_recorded_yields_above_one_are_overages(spark):
    derived = {"encapsulation_status": "done", "encapsulation_units": "1100"}
    raw_df = make_sheet_df(
        spark,
        {"encapsulation_yield": "1.0001"},
        {"encapsulation_yield": "1"},
        {},
        derived,
    )
    assert clean_and_collect(
        spark, raw_df, "encapsulation_yield", "encapsulation_overage"
    ) == [
        (1.0001, True),
        (1.0, False),
        (None, False),
        (1.1, False),
    ]


def test_corrections_require_exact_match_and_do_not_chain(spark):
    raw_df = make_sheet_df(
        spark, *({"generic_name": name} for name in ("A", "B", "A ", None))
    )
    assert clean_and_collect(
        spark, raw_df, "generic_name", corrections={"A": "B", "B": "C"}
    ) == [("B",), ("C",), ("A ",), (None,)]


def test_dedupe_keeps_entire_last_row_per_job_order_and_product(spark):
    raw_df = make_sheet_df(
        spark,
        {"source_file": "b.xlsx", "lot_number": None},
        {},
        {"product_name": "LAYER 2"},
        {"jo_number": None},
        {"jo_number": None},
    )
    deduped_df = dedupe.keep_last(raw_df, BATCH_KEY)
    assert_same_rows(
        deduped_df.select("source_row", "lot_number"), [(2, None), (4, "L1"), (6, "L1")]
    )
    assert_same_rows(dedupe.keep_last(deduped_df, BATCH_KEY), collect_rows(deduped_df))
    assert collect_rows(dedupe.dedupe_summary(raw_df)) == [(5, 2, 3)]
    duplicates_df = dedupe.duplicate_rows(raw_df).select(
        "source_row", "copies", "is_kept"
    )
    assert_same_rows(
        duplicates_df, [(2, 2, True), (3, 2, False), (5, 2, False), (6, 2, True)]
    )


def test_unpivot_rounds_units_half_even_and_yields_half_up(spark):
    cells = {
        "compression_units": "2.5",
        "coating_units": "3.5",
        "coating_yield": "96,215%",
        "coating_machine": "c/o X",
    }
    cleaned_df = cleaning.flag_overages(
        cleaning.uppercase_text(cleaning.parse_cells(make_sheet_df(spark, cells)))
    )
    runs_df = unpivot_stages(cleaned_df, [])
    assert collect_rows(
        runs_df, "stage", "machine_name", "date_id", "actual_output_units", "yield_pct"
    ) == [
        ("wet_granulation", None, 20260105, None, None),
        ("dry_blending", "Drum 1", 20260105, None, Decimal("0.99")),
        ("compression", "PRESS A", 20260108, 2, Decimal("0.98")),
        ("encapsulation", None, None, None, None),
        ("coating", None, None, 4, Decimal("0.9622")),
    ]


def test_bounds_are_inclusive_and_violations_report_raw_value(spark):
    raw_df = make_sheet_df(
        spark,
        {
            "coating_yield": "150%",
            "coating_date": "12/31/2030",
            "lot_number": "L" * 50,
            "blender": "logbook" * 99,
        },
        {
            "coating_yield": "5%",
            "coating_date": "1/1/2031",
            "batch_size": " 0 ",
            "dosage_form": "Tablet",
        },
    )
    assert_same_rows(
        quality.constraint_violations(raw_df).drop("source_file"),
        [
            (3, "coating_yield", "range", "5%"),
            (3, "coating_date", "calendar", "1/1/2031"),
            (3, "batch_size", "range", " 0 "),
            (3, "dosage_form", "enum", "Tablet"),
        ],
    )


def test_blank_text_and_zero_batch_size_count_as_present(spark):
    raw_df = make_sheet_df(
        spark,
        {"jo_number": " ", "batch_size": "0"},
        {"generic_name": None, "batch_size": "1.5"},
    )
    assert collect_rows(
        quality.missing_required_fields(raw_df), "batch_size", "missing_fields"
    ) == [("1.5", "generic_name,batch_size")]


def test_key_conflicts_compare_parsed_sizes_and_case_normalized_machine_names(spark):
    other_job = {"jo_number": "JO-2"}
    raw_df = make_sheet_df(
        spark,
        {},
        {"batch_size": "1e3", "coating_machine": "Press A"},
        other_job,
        other_job | {"lot_number": None},
    )
    conflicts_df = references.key_conflicts(raw_df)
    assert_same_rows(
        conflicts_df,
        [("dim_job_order", "JO-2", 2, 2), ("dim_machine", "PRESS A", 2, 5)],
    )


@pytest.fixture(scope="module")
def gate_report(spark):
    raw_df = make_sheet_df(
        spark,
        {"batch_size": "0"},
        {},
        MISSING_YIELD | {"source_file": "gap.xlsx"},
        {
            "source_file": "two.xlsx",
            "generic_name": None,
            "compression_yield": None,
            "compression_units": "2000",
        },
    )
    return validate_delivery(Delivery(raw_df), make_cleaning_lists(spark))


def test_quality_gate_validates_each_file_after_deduplication(gate_report):
    assert gate_report.refused_files == 2
    assert_same_rows(
        gate_report.files,
        [
            ("a.xlsx", 2, 1, 0, 0, 0, True, None),
            ("gap.xlsx", 1, 1, 0, 1, 0, False, "done_without_yield: 1"),
            (
                "two.xlsx",
                1,
                1,
                1,
                0,
                1,
                False,
                "missing_required: 1; breaking_rules: 1",
            ),
        ],
    )


def test_quality_gate_reports_cell_level_findings(gate_report):
    assert_same_rows(
        gate_report.findings.select("source_row", "check_name", "detail"),
        [
            (3, gate.DUPLICATE, "last of 2 entries"),
            (4, "done_without_yield", "compression_yield: missing"),
            (5, "missing_required", "generic_name: missing"),
            (5, "breaking_rules", "compression_yield: range"),
        ],
    )
