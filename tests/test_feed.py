"""Tests for exactly-once feed ingestion and per-file statuses. Files are synthetic, and some are deliberately corrupt."""

import os
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from lotwise.cli import EXIT_NEEDS_ATTENTION, main
from lotwise.schemas import RAW_ROWS
from lotwise.sources.snapshots import Draft, Snapshot
from lotwise.streaming import sheets
from lotwise.streaming.feed import (
    ALREADY_READ_REASON,
    FEED_LOG,
    feed_from_inbox,
    feed_rows,
    get_unresolved_rejections,
    rows_folder,
)
from lotwise.streaming.sink import AVAILABLE_NOW, Pace, current_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.deliveries import (
    as_csv,
    as_parquet,
    as_workbook,
    write_files,
    make_records,
    values,
)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "feed")


@pytest.fixture
def feed(spark, tmp_path, location):
    def write_and_ingest(
        files: dict[str, bytes], trigger: Pace = AVAILABLE_NOW
    ) -> list[tuple]:
        feed_from_inbox(
            spark, write_files(tmp_path / "inbox", files), location, trigger
        ).awaitTermination()
        return collect_rows(feed_rows(spark, location), *RAW_ROWS.schema.names)

    return write_and_ingest


def read_file_statuses(spark, location: str) -> list[tuple]:
    return sorted(
        collect_rows(
            Snapshot.open(spark, location).read(FEED_LOG),
            "source_file",
            "status",
            "row_count",
        )
    )


def test_downstream_query_counts_rows_from_hidden_nested_and_mixed_format_files(
    spark, tmp_path, location, feed
):
    valid_files = {
        name: as_csv(make_records(name))
        for name in ("jan.csv", "_feb.csv", ".x.csv", "_late/mar.csv")
    }
    valid_files |= {
        "sub/_apr.parquet": as_parquet(make_records("sub/_apr.parquet")),
        "may.xlsx": as_workbook("may.xlsx"),
    }
    corrupt_files = {
        "cut.parquet": as_parquet(make_records("cut"))[:-8],
        "empty.xlsx": b"",
    }
    write_files(tmp_path / "inbox", valid_files | corrupt_files)
    for name in valid_files:
        os.utime(
            tmp_path / "inbox" / name,
            (0, datetime(2026, 3, 1, 23, 59, tzinfo=UTC).timestamp()),
        )

    assert_same_rows(
        feed({}), [row for name in valid_files for row in values(make_records(name))]
    )
    expected = [(name, "read", 2) for name in valid_files] + [
        (name, "refused", 0) for name in corrupt_files
    ]
    assert read_file_statuses(spark, location) == sorted(expected)
    assert len(feed_rows(spark, location).inputFiles()) == 1

    sheets.track_sheet_quality(
        spark, rows_folder(location), str(tmp_path / "quality")
    ).awaitTermination()
    quality_df = current_rows(
        Snapshot.open(spark, str(tmp_path / "quality")), sheets.SHEET_QUALITY
    )
    assert collect_rows(quality_df, "received_date", "rows_received") == [
        (date(2026, 3, 1), 12)
    ]


def test_ingests_repaired_file_and_rejects_file_modified_after_ingestion(
    spark, location, feed
):
    feed(
        {
            "a.csv": as_csv(make_records("a")),
            "b.parquet": as_parquet(make_records("b"))[:-8],
        }
    )
    assert collect_rows(get_unresolved_rejections(spark, location), "source_file") == [
        ("b.parquet",)
    ]

    rows = feed(
        {
            "a.csv": as_csv(make_records("a", 3)),
            "b.parquet": as_parquet(make_records("b")),
        },
        Pace(files_per_delivery=1),
    )
    assert_same_rows(rows, values(make_records("a") + make_records("b")))
    assert collect_rows(get_unresolved_rejections(spark, location)) == [
        ("a.csv", ALREADY_READ_REASON)
    ]
    assert_same_rows(feed({}), rows)
    assert (
        Snapshot.open(spark, location).version == 3
        and len(read_file_statuses(spark, location)) == 4
    )


@pytest.mark.parametrize("was_logged", [False, True])
def test_ingests_exactly_once_despite_crash_before_or_after_log_commit(
    spark, location, feed, monkeypatch, was_logged
):
    original_commit = Draft.commit

    def simulate_crash(draft: Draft) -> None:
        if was_logged:
            original_commit(draft)
        raise OSError("crash, for the test")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Draft, "commit", simulate_crash)
        feed({"a.csv": as_csv(make_records("a"))})
    assert feed_rows(spark, location).isEmpty()
    assert_same_rows(
        feed({"b.csv": as_csv(make_records("b"))}),
        values(make_records("a") + make_records("b")),
    )
    assert read_file_statuses(spark, location) == [
        ("a.csv", "read", 2),
        ("b.csv", "read", 2),
    ]


def test_rejects_feed_location_inside_inbox(spark, tmp_path):
    with pytest.raises(ValueError, match="must not lie in its inbox"):
        feed_from_inbox(spark, str(tmp_path), str(tmp_path / "feed"))


def test_feed_command_reports_rejected_files(spark, tmp_path, location, capsys):
    inbox = write_files(
        tmp_path / "inbox", {"_a.csv": as_csv(make_records("a")), "~$b.xlsx": b"locked"}
    )
    assert main(["feed", inbox, location]) == EXIT_NEEDS_ATTENTION
    assert (
        "~$b.xlsx" in capsys.readouterr().out
        and feed_rows(spark, location).count() == 2
    )
