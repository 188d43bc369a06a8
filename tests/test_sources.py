"""Tests for workbook ingestion, CSV exports and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lotwise.plans.ingest import ingest_inbox
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_WORKBOOKS
from lotwise.sources.exports import write_exports
from lotwise.sources.landing import land_files
from lotwise.sources.records import Delivery, read_delivery
from lotwise.sources.xlsx import Workbook
from tests.support import workbooks
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df, make_sheet_df
from tests.support.workbooks import Cell, numeric_cell, make_workbook


@pytest.mark.parametrize(
    "cell, text",
    [
        (" n/a ", " n/a "),
        ("one\r\ntwo", "one\r\ntwo"),
        (
            Cell(
                't="inlineStr"',
                "<is><r><t>A </t></r><r><t>&amp; B</t></r><rPh><t>hint</t></rPh></is>",
            ),
            "A & B",
        ),
        (numeric_cell("0.96499999999999997", workbooks.PERCENT), "0.96499999999999997"),
        (numeric_cell("46027", workbooks.DATE), "2026-01-05 00:00:00"),
        (
            numeric_cell("46027.354166666664", workbooks.DATE_AND_TIME),
            "2026-01-05 08:30:00",
        ),
        (numeric_cell("46027.999999", workbooks.DATE_AND_TIME), "2026-01-06 00:00:00"),
        (numeric_cell("46027", workbooks.CUSTOM_DATE), "2026-01-05 00:00:00"),
        (numeric_cell("46027", workbooks.CUSTOM_NUMBER), "46027"),
        (numeric_cell("1e300", workbooks.DATE), "1e300"),
        (Cell("", "<f>B2/C2</f><v>0.98</v>"), "0.98"),
        (Cell('t="str"', '<f>"JO-"&amp;1</f><v>JO-1</v>'), "JO-1"),
        (Cell('t="e"', "<f>1/0</f><v>#DIV/0!</v>"), None),
        (Cell("", "<f>B2</f>"), None),
        ("", None),
    ],
)
def test_reads_stored_cell_values_as_text(cell, text):
    ((_, row_values),) = Workbook(make_workbook({1: [None, cell]})).rows()
    assert row_values.get(2) == text


def test_ingest_maps_headers_in_any_order_and_tolerates_corrupt_files(spark, tmp_path):
    rows = {
        1: ["Lot No.", "Operator", "JO Number", "jo number"],
        2: ["L1", "someone", "JO-1", "x"],
        3: [None, "only an unknown column"],
        7: [None, None, "JO-2"],
    }
    inbox = tmp_path / "inbox"
    (inbox / "week 2").mkdir(parents=True)
    (inbox / "a.xlsx").write_bytes(make_workbook(rows))
    (inbox / "week 2" / "copy of a.xlsx").write_bytes(make_workbook(rows))
    (inbox / "headers only.xlsx").write_bytes(make_workbook({1: rows[1]}))
    # Truncate the workbook to simulate a corrupt file.
    (inbox / "short.xlsx").write_bytes(make_workbook(rows)[:-40])

    ingested = ingest_inbox(spark, str(inbox), str(tmp_path / "raw"))

    expected_records = [(2, "JO-1", "L1", None), (7, "JO-2", None, None)]
    assert_same_rows(
        ingested.rows.select(
            "source_file", "source_row", "jo_number", "lot_number", "batch_size"
        ),
        [
            (name, *record)
            for name in ("a.xlsx", "week 2/copy of a.xlsx")
            for record in expected_records
        ],
    )
    assert collect_rows(ingested.unreadable) == [
        ("short.xlsx", "unreadable workbook: BadZipFile: File is not a zip file")
    ]
    delivery = read_delivery(spark, str(tmp_path / "raw"), "parquet", Scratch(spark))
    assert (delivery.rows.count(), delivery.unreadable.count()) == (4, 1)


def test_landing_preserves_file_names_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "plain.xlsx",
        "~$lock.xlsx",
        "../up.xlsx",
        "_x",
        ".x",
        "%%x",
        "a%20b+c #1?.xlsx",
        "a=b",
        "é😀",
        "x:[y]{z}*",
    ]
    names += ["", "..", ".lotwise-landing", "packed.gz", "line\n", "Я" * 200, "x" * 300]
    files = (
        {
            "source_file": name,
            "file_bytes": make_workbook({1: ["JO Number"], 2: [f"JO {name}"]}),
        }
        for name in names
    )
    inbox = tmp_path / "plant" / "in box"
    assert land_files(make_df(spark, BATCH_WORKBOOKS, files), str(inbox)) == len(names)
    assert list(inbox.parent.iterdir()) == [inbox]
    ingested = ingest_inbox(spark, str(inbox), str(tmp_path / "raw"))
    assert_same_rows(
        ingested.rows.select("source_file", "jo_number"),
        [(name, f"JO {name}") for name in names],
    )
    assert ingested.unreadable.isEmpty()


def test_large_workbook_is_ingested_atomically(spark, tmp_path):
    rows = {1: ["JO Number"]} | {
        row_number: [f"JO-{row_number}"] for row_number in range(2, 12_002)
    }
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "long.xlsx").write_bytes(make_workbook(rows))
    # Deliberately corrupt: the last cell references a shared string that does not exist.
    (tmp_path / "inbox" / "torn.xlsx").write_bytes(
        make_workbook(rows | {12_002: [Cell('t="s"', "<v>99999</v>")]})
    )
    ingested = ingest_inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "raw"))
    assert collect_rows(ingested.rows.groupBy("source_file").count()) == [
        ("long.xlsx", 12_000)
    ]
    assert collect_rows(ingested.unreadable, "source_file") == [("torn.xlsx",)]


def read_exports(spark, export_dir: Path) -> Delivery:
    return read_delivery(spark, str(export_dir), "csv", Scratch(spark))


def test_csv_round_trip_preserves_cell_values(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and encoding.
    values = [" a ", "\t", '"', '""', 'a,"b"', "\\", 'a\\"', "\r", "a\r\nb", "\n\n"]
    values += ["#x", "NaN", "null", "\ufeffé😀", "\0"]
    sheet_df = make_sheet_df(
        spark,
        *(
            {"source_file": value, "jo_number": value, "coating_status": value}
            for value in values
        ),
        {},
    )
    write_exports(sheet_df, str(tmp_path / "exports"), rows_per_file=2)
    files = list((tmp_path / "exports").glob("*.csv"))
    assert len(files) > 1 and all("% Yield_Ctng" in file.read_text() for file in files)
    assert_same_rows(
        read_exports(spark, tmp_path / "exports").rows, collect_rows(sheet_df)
    )


def test_csv_round_trip_converts_empty_string_to_null(spark, tmp_path):
    write_exports(make_sheet_df(spark, {"lot_number": ""}), str(tmp_path / "exports"))
    assert collect_rows(
        read_exports(spark, tmp_path / "exports").rows, "lot_number"
    ) == [(None,)]


def test_rejects_export_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "other.csv").write_text("source_file,source_row,Something\na,2,b\n")
    delivery = read_exports(spark, tmp_path)
    reason = "unreadable csv: ValueError: 26 columns are missing or repeated, such as JO Number"
    assert delivery.rows.isEmpty() and collect_rows(delivery.unreadable) == [
        ("other.csv", reason)
    ]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sibling_dir = checkpoint_dir / "somebody else's"
    sibling_dir.mkdir()
    with Scratch(spark) as scratch:
        scratch_dir = Path(scratch.path("").removeprefix("file:"))
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch_dir.parent == checkpoint_dir and scratch_dir.exists()
    assert sibling_dir.exists() and not scratch_dir.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(conf={}, sparkContext=spark_context))
