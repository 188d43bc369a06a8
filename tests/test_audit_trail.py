"""Tests for the cleaning audit trail and fallback date formats."""

import re
from datetime import date

from lotwise.operators.audit_trail import get_changed_cells
from lotwise.operators.cleaning import parse_dates
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_SHEET
from lotwise.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import RecordingScratch
from tests.support.tables import make_cleaning_lists, make_sheet_df

# Overrides for a row that cleaning leaves unchanged.
CLEAN_CELLS = {
    "compression_machine": "PRESS A",
    "compression_status": "DONE",
    "encapsulation_status": "NOT REQUIRED",
    "coating_status": "NOT REQUIRED",
}


def test_each_changed_cell_is_listed_once_with_first_matching_change_type(spark):
    missing_yield = {"compression_yield": "n/a", "compression_units": None}
    overrides = [
        {},
        {
            "compression_yield": "n/a",
            "compression_units": "900",
            "coating_units": "\u00a0",
            "coating_date": "soon",
        },
        missing_yield
        | {
            "generic_name": "ALFAMINE",
            "compression_status": "done",
            "coating_status": None,
        },
        {
            "coating_yield": "96,5%",
            "compression_yield": "0.94",
            "coating_machine": "pan",
            "blender": "drum",
        },
        missing_yield
        | {
            "source_file": "b.xlsx",
            "coating_yield": "10",
            "encapsulation_status": "skipped",
        },
    ]
    raw_df = make_sheet_df(spark, *(CLEAN_CELLS | override for override in overrides))
    assert_same_rows(
        get_changed_cells(
            raw_df,
            make_cleaning_lists(spark, {"ALFAMINE": "ALPHAMINE"}),
            Scratch(spark),
        ).drop("source_file"),
        [
            (3, "compression_yield", "derived", "n/a", 0.9, None),
            (3, "coating_date", "unreadable", "soon", None, None),
            (4, "compression_yield", "imputed", "n/a", 0.94, None),
            (4, "generic_name", "corrected", "ALFAMINE", None, "ALPHAMINE"),
            (4, "compression_status", "upper_cased", "done", None, "DONE"),
            (4, "coating_status", "inferred", None, None, "NOT REQUIRED"),
            (5, "coating_yield", "rescaled", "96,5%", 0.965, None),
            (5, "coating_machine", "upper_cased", "pan", None, "PAN"),
            (6, "compression_yield", "unreadable", "n/a", None, None),
            (6, "encapsulation_status", "inferred", "skipped", None, "NOT REQUIRED"),
        ],
    )


def test_fallback_date_formats_are_tried_after_standard_formats(spark):
    expected_dates = {
        "\u00a05-jan-2026 ": date(2026, 1, 5),
        "31.12.2025": date(2025, 12, 31),
        "2/1/2026": date(2026, 2, 1),
        "13/1/2026": date(2026, 1, 13),
        "30-Feb-2026": None,
        "5-Jan-2026 or so": None,
        " ": None,
        None: None,
    }
    raw_df = make_sheet_df(spark, *({"coating_date": text} for text in expected_dates))
    parsed_df = parse_dates(
        raw_df, formats=["d-MMM-yyyy", "dd.MM.yyyy", "d/M/yyyy"]
    ).orderBy("source_row")
    assert collect_rows(parsed_df, "coating_date") == [
        (day,) for day in expected_dates.values()
    ]


def test_audit_trail_scans_sheet_twice(spark, small_folder, plan_of):
    scratch, scan_count = RecordingScratch(spark), 0
    audit_df = get_changed_cells(
        read_table(spark, small_folder, BATCH_SHEET),
        make_cleaning_lists(spark),
        scratch,
    )
    for df in (*scratch.plans, audit_df):
        df.collect()
        final_plan, _, _ = plan_of(df).partition("== Initial Plan ==")
        scan_count += len(
            re.findall(r"FileScan parquet \[[^]]*compression_units", final_plan)
        )
    assert scan_count == 2
