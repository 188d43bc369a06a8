"""Tests for inferring day-first or month-first date order."""

from datetime import date

import pytest

from lotwise.cli import EXIT_NEEDS_ATTENTION, main
from lotwise.operators.cleaning import clean_batches
from lotwise.plans.setup import create_warehouse
from lotwise.plans.validate import review_dates
from lotwise.runtime.scratch import Scratch
from lotwise.sources.warehouse import open_star
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_cleaning_lists, make_sheet_df

# File name -> (month-first votes, day-first votes, inferred order, {raw blending date: parsed date}).
FILES = {
    "days": (
        0,
        1,
        "day_first",
        {
            "\xa025/03/2026 ": date(2026, 3, 25),
            "3/4/2026": date(2026, 4, 3),
            "TBA": None,
        },
    ),
    "months": (
        1,
        0,
        "month_first",
        {
            "3/25/2026": date(2026, 3, 25),
            "3/4/2026": date(2026, 3, 4),
            "31/2/2026": None,
        },
    ),
    "mixed": (
        1,
        2,
        "day_first",
        {
            "29/2/2024": date(2024, 2, 29),
            "13/1/2026": date(2026, 1, 13),
            "1/13/2026": None,
        },
    ),
    "tied": (1, 1, "ambiguous", {"13/1/2026": None, "1/13/2026": date(2026, 1, 13)}),
    "open": (
        0,
        0,
        "ambiguous",
        {"3/4/2026": date(2026, 3, 4), "29/2/2026": None, "13/1/0000": None},
    ),
    "plain": (
        0,
        0,
        "none",
        {"2026-03-04": date(2026, 3, 4), "25/3/26": None, "٢٥/3/2026": None},
    ),
}


@pytest.fixture(scope="module")
def sheets(spark):
    cells = [(name, cell) for name, (*_, dates) in FILES.items() for cell in dates]
    rows = (
        {"source_file": name, "jo_number": name + cell, "compounding_date": cell}
        for name, cell in cells
    )
    return make_sheet_df(
        spark, *(row | {"compression_date": "5/6/2026"} for row in rows)
    )


def test_infers_date_order_per_file_and_column(sheets, tmp_path, caplog):
    review = review_dates(sheets, str(tmp_path / "orders"))
    blending_df = review.cells.filter("date_column = 'compounding_date'")
    assert_same_rows(
        blending_df.select(
            "source_file",
            "month_first_votes",
            "day_first_votes",
            "date_order",
            "stage_date",
        ),
        [
            (name, *inference, parsed_date)
            for name, (*inference, dates) in FILES.items()
            for parsed_date in dates.values()
        ],
    )
    other_rows = collect_rows(
        review.cells.exceptAll(blending_df), "date_column", "date_order", "stage_date"
    )
    assert set(other_rows) == {("compression_date", "ambiguous", date(2026, 5, 6))}
    flagged_df = review.doubtful.filter("date_column = 'compounding_date'")
    assert sorted(collect_rows(flagged_df, "source_file")) == [
        ("mixed",),
        ("open",),
        ("tied",),
    ]
    assert "in doubt in 9 columns" in caplog.text


def test_cleaning_infers_date_order_only_when_enabled(spark, sheets):
    def parse_blending_dates(infer: bool) -> dict:
        cleaned_df = clean_batches(
            sheets,
            make_cleaning_lists(spark)._replace(infer_date_order=infer),
            Scratch(spark),
        )
        return dict(collect_rows(cleaned_df, "jo_number", "compounding_date"))

    assert parse_blending_dates(True) == {
        name + cell: parsed_date
        for name, (*_, dates) in FILES.items()
        for cell, parsed_date in dates.items()
    }
    assert parse_blending_dates(False)["days3/4/2026"] == date(2026, 3, 4)


def test_loads_day_first_file_without_explicit_date_format(spark, sheets, tmp_path):
    source = str(tmp_path / "raw")
    location = create_warehouse(spark, str(tmp_path / "plant")).root
    sheets.filter("source_file = 'days'").write.parquet(source)
    assert main(["dates", source]) == EXIT_NEEDS_ATTENTION
    assert main(["load", source, location, "--infer-date-order"]) == 0
    blending_df = (
        open_star(spark, location)
        .fact.filter("stage = 'dry_blending'")
        .select("date_id")
    )
    assert_same_rows(blending_df, [(20260325,), (20260403,), (None,)])
    assert len(list(tmp_path.glob("plant/runs/*/date_orders"))) == 1
