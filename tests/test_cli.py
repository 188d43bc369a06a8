"""End-to-end tests for the command-line interface."""

from decimal import Decimal

import pytest

from lotwise.cli import EXIT_FAILURE, EXIT_NEEDS_ATTENTION, main
from lotwise.schemas import BATCH_SHEET, FACT, MACHINES
from lotwise.sources.exports import write_exports
from lotwise.sources.snapshots import read_published
from lotwise.sources.warehouse import open_warehouse
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    batch,
    make_df,
    run,
    make_sheet_df,
    make_sheet_rows,
    make_star_tables,
    write_folder,
)
from tests.support.workbooks import make_workbooks


@pytest.fixture
def lotwise(spark, tmp_path):
    """Return a CLI runner that resolves arguments prefixed with @ to paths under tmp_path."""
    return lambda *args: main(
        [str(tmp_path / arg[1:]) if arg.startswith("@") else arg for arg in args]
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, content in make_workbooks(
        make_sheet_rows({}, {"source_file": "bad.xlsx", "batch_size": None})
    ).items():
        (tmp_path / "inbox" / name).write_bytes(content)


def test_loads_workbooks_and_publishes_reports(spark, lotwise, inbox, tmp_path, capsys):
    assert lotwise("create", "@plant") == 0
    assert lotwise("validate", "@inbox", "--findings") == EXIT_NEEDS_ATTENTION
    assert "batch_size: missing" in capsys.readouterr().out
    assert lotwise("load", "@inbox", "@plant") == EXIT_NEEDS_ATTENTION
    assert lotwise("show", "@plant", "load_log") == 0
    assert "missing_required: 1" in capsys.readouterr().out
    assert lotwise("show", "@plant", "load_log", "--version", "1") == EXIT_FAILURE
    assert (
        lotwise("add-target", "@plant", "compression", "TABLET", "98.5", "2026-01-01")
        == 0
    )
    assert lotwise("retire", "@plant", "PRESS A") == 0
    assert lotwise("compact", "@plant") == 0
    assert lotwise("audit", "@plant") == 0
    assert (
        lotwise("publish", "@plant", "@reports", "--year", "2026", "--modules", "5")
        == 0
    )
    assert lotwise("query", "loss_by_stage", "@plant", "--output", "@loss") == 0
    assert lotwise("sql", "@plant", "SELECT count(*) AS days FROM dim_date") == 0

    assert "2922" in capsys.readouterr().out.rpartition("days")[2]
    retired_df = (
        open_warehouse(spark, str(tmp_path / "plant"))
        .read(MACHINES)
        .filter("NOT is_active")
    )
    assert collect_rows(retired_df, "machine_name") == [("PRESS A",)]
    below_target_df = read_published(
        spark, str(tmp_path / "reports"), "below_target_rate"
    )
    assert dict(collect_rows(below_target_df, "stage", "below_target_count")) == {
        "compression": 1,
        "dry_blending": 0,
    }
    assert dict(collect_rows(spark.read.parquet(str(tmp_path / "loss")))) == {
        "compression": 20,
        "dry_blending": 10,
    }


def test_backfills_exports_and_applies_corrections(spark, lotwise, inbox, tmp_path):
    write_exports(
        make_sheet_df(spark, {"compression_yield": "0.5"}), str(tmp_path / "exports")
    )
    assert lotwise("backfill", "@exports", "@plant", "--format", "csv") == 0
    (unmatched_workbook,) = make_workbooks(
        make_sheet_rows({"jo_number": "JO-9"})
    ).values()
    (tmp_path / "inbox" / "new.xlsx").write_bytes(unmatched_workbook)
    (tmp_path / "inbox" / "empty.xlsx").touch()
    assert lotwise("ingest", "@inbox", "@raw") == EXIT_NEEDS_ATTENTION
    assert (
        lotwise(
            "correct", "@raw", "@plant", "--format", "parquet", "--skipped", "@skipped"
        )
        == EXIT_NEEDS_ATTENTION
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "skipped")).select("source_file", "reason"),
        [
            ("bad.xlsx", "batch_size: missing"),
            ("new.xlsx", "jo_number: not stored"),
            ("empty.xlsx", "unreadable workbook: EOFError: File is empty"),
        ],
    )
    compression_df = (
        open_warehouse(spark, str(tmp_path / "plant"))
        .read(FACT)
        .filter("stage = 'compression'")
    )
    assert collect_rows(compression_df, "yield_pct") == [(Decimal("0.98"),)]
    assert lotwise("correct", "@exports", "@plant", "--format", "csv") == 0


def test_checked_load_supports_audit_and_queries_on_aggregates_and_buckets(
    spark, lotwise, tmp_path
):
    def read_output_rows(name: str, *columns: str) -> list[tuple]:
        return sorted(collect_rows(spark.read.parquet(str(tmp_path / name)), *columns))

    files = [
        {"source_file": name, "file_bytes": content}
        for name, content in make_workbooks(make_sheet_rows({})).items()
    ]
    write_folder(
        tmp_path,
        batch_workbooks=files,
        **make_star_tables([batch(compression=run(20250301, "0.9"))]),
    )
    assert lotwise("create", "@plant", "--take-over", "@") == 0
    assert lotwise("keep-totals", "@plant") == 0
    assert lotwise("land", "@batch_workbooks.parquet", "@inbox") == 0
    assert lotwise("load", "@inbox", "@plant", "--check") == 0
    assert lotwise("audit", "@plant", "--since", "3") == 0
    assert lotwise("changes", "@plant", "--output", "@changes") == 0
    assert lotwise("layout", "@plant", "--output", "@layout") == 0
    assert lotwise("bucket", "@plant", "--buckets", "2") == 0
    for name in ("loss_by_form", "batch_stage_loss"):
        assert lotwise("query", name, "@plant", "--output", f"@{name}") == 0

    assert read_output_rows("changes", "stage", "old_date_id", "new_date_id")[0] == (
        "compression",
        20250301,
        20260108,
    )
    assert read_output_rows("layout") == [("2026-01", 5, 5, 5, 100.0)]
    assert read_output_rows("loss_by_form") == [("TABLET", 30)] and read_output_rows(
        "batch_stage_loss", "total_loss"
    ) == [(29.8,)]


def test_applies_date_format_and_short_name_options(spark, lotwise, tmp_path):
    def read_report_rows(name: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_rows(
                read_published(spark, str(tmp_path / "reports"), name), *columns
            )
        )

    make_sheet_df(spark, {"compounding_date": "5-Feb-2025"}).write.parquet(
        str(tmp_path / "raw")
    )
    assert lotwise("trail", "@raw", "--format", "parquet", "--output", "@trail") == 0
    unparseable_df = spark.read.parquet(str(tmp_path / "trail")).filter(
        "change_kind = 'unreadable'"
    )
    assert collect_rows(unparseable_df, "cell_text") == [("5-Feb-2025",)]
    assert lotwise("create", "@plant") == 0
    assert (
        lotwise(
            "load",
            "@raw",
            "@plant",
            "--format",
            "parquet",
            "--date-format",
            "d-MMM-yyyy",
        )
        == 0
    )
    assert (
        lotwise(
            "publish",
            "@plant",
            "@reports",
            "--modules",
            "6",
            "--short-name",
            "ALPHAMINE",
            "Alpha",
        )
        == 0
    )
    assert (
        lotwise("findings", "@plant", "@reports", "--short-name", "ALPHAMINE", "Alpha")
        == 0
    )
    assert lotwise("restate", "@plant", "@reports") == 0

    assert read_report_rows("monthly_loss") == [("2025-02", "Feb", 10, 30)]
    assert read_report_rows("loss_by_stage", "stage_label") == [
        ("Compression",),
        ("Dry Blending",),
    ]
    assert read_report_rows(
        "top_generics_by_loss", "generic_name", "generic_name_short"
    ) == [("ALPHAMINE", "Alpha")]
    assert read_report_rows("management_findings", "caption") == [("ALL",), ("Alpha",)]
    assert read_report_rows("restated_months", "month", "old_runs", "new_runs")[0] == (
        "2025-02",
        0,
        1,
    )


@pytest.mark.parametrize(
    "job, inbox_of, column, expected",
    [
        ("latest-job-orders", "@sheets", "entries", 2),
        ("sheet-quality", "@sheets", "rows_received", 2),
        ("yield-alerts", "@runs", "alert", True),
        ("sla-breaches", "@runs", "elapsed_days", 30),
    ],
)
def test_track_processes_backlog_and_writes_output(
    spark, lotwise, tmp_path, job, inbox_of, column, expected
):
    tables = make_star_tables(
        [batch(dry_blending=run(20250301), encapsulation=run(20250302, "0.9"))]
    )
    make_df(spark, FACT, tables[FACT.name]).write.parquet(str(tmp_path / "runs"))
    make_df(spark, BATCH_SHEET, make_sheet_rows({}, {})).write.parquet(
        str(tmp_path / "sheets")
    )
    options = [
        "--warehouse",
        write_folder(tmp_path, **tables),
        "--reporting-day",
        "2025-03-31",
        "--output",
        "@result",
    ]
    assert lotwise("track", inbox_of, "@tracked", job, *options) == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "result")), column) == [
        (expected,)
    ]


@pytest.mark.parametrize("command", ["load", "watch"])
def test_missing_warehouse_prints_error_and_fails(lotwise, inbox, capsys, command):
    assert lotwise(command, "@inbox", "@nowhere") == EXIT_FAILURE
    assert "lotwise: warehouse not found" in capsys.readouterr().err
