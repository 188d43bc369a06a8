"""Tests that every input file is ingested or reported as rejected. Files are synthetic, and many are deliberately corrupt."""

import gzip
import io
import time
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count_distinct

from lotwise.cli import EXIT_NEEDS_ATTENTION, main
from lotwise.plans.ingest import ingest_inbox
from lotwise.plans.setup import create_warehouse
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import (
    BATCH_SHEET,
    BATCH_WORKBOOKS,
    DECODED_ROWS,
    JOB_ORDERS,
    LOAD_LOG,
)
from lotwise.sources import decoding
from lotwise.sources.decoding import StorageError, StoredFile
from lotwise.sources.exports import csv_rows, gzipped_csv_rows, parquet_rows
from lotwise.sources.folders import list_files
from lotwise.sources.landing import land_files
from lotwise.sources.records import decode_delivery, read_delivery, reconcile
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import empty_table, read_table
from lotwise.streaming import inbox as inbox_news
from lotwise.streaming.backlog import split_into_deliveries
from lotwise.streaming.sink import Pace
from lotwise.streaming.workbooks import watch_workbooks
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.deliveries import (
    as_csv,
    as_parquet,
    as_workbook,
    write_files,
    make_records,
    values,
)
from tests.support.plans import RecordingScratch, settings
from tests.support.tables import (
    VALID_CELLS,
    make_cleaning_lists,
    make_df,
    make_sheet_rows,
)
from tests.support.workbooks import make_workbooks


def edge_case_records(count: int) -> list[dict]:
    rng = Random(1)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\\",
        "\0",
        "é😀",
        " ",
        "a long stretch of plain text" * 9,
    ]
    remarks = (
        "".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(count)
    )
    return make_sheet_rows(*({"coating_status": remark} for remark in remarks))


def test_validates_files_by_content_regardless_of_name_or_depth(spark, tmp_path):
    names = ("jan.csv", "_feb.csv", ".x.csv", "sub/mar.csv", "misnamed.xlsx")
    valid_files = {name: ("csv", as_csv(make_records(name))) for name in names} | {
        "book": ("workbook", as_workbook("book"))
    }
    valid_files |= {
        name: ("parquet", as_parquet(make_records(name)))
        for name in ("_a/.b/_c.parquet", "x:[1]*.csv")
    }
    valid_files |= {
        "bom.csv": ("csv", b"\xef\xbb\xbf" + as_csv(make_records("bom.csv")))
    }
    valid_files |= {
        name: ("csv", gzip.compress(as_csv(make_records(name))))
        for name in ("apr.csv.gz", "packed")
    }
    rows = make_records("lost")
    corrupt_files = {
        "cut.gz.csv": gzip.compress(as_csv(rows))[:-4],
        "flipped.gz.csv": gzip.compress(as_csv(rows), compresslevel=0).replace(
            b"Drum", b"Drom", 1
        ),
        "long.csv": as_csv(rows) + b"," * 28,
        "short.csv": as_csv(rows)[:-9],
        "in a cell.csv": as_csv([rows[0] | {"coating_status": "cut,\nhere"}])[:-5],
        "latin.csv": as_csv(rows).replace(b"Drum", b"Dr\xfcm"),
        "row.csv": as_csv([rows[0] | {"source_row": "two"}]),
        "lineage.csv": as_csv([rows[0] | {"source_row": None}]),
        "empty.csv": b"",
        "cut.parquet": as_parquet(rows)[:-8],
        "flipped.parquet": as_parquet(
            rows, write_page_checksum=True, compression="none"
        ).replace(b"Drum", b"Drom", 1),
    }
    ignored_files = {"_SUCCESS": b"", "sub/.mar.csv.crc": b"crc\0"}
    files = (
        {name: content for name, (_, content) in valid_files.items()}
        | corrupt_files
        | ignored_files
        | {"head.csv": as_csv([])}
    )

    ingested = ingest_inbox(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )

    expected = [
        (file_format, name, "read", 2, 2 * len(VALID_CELLS), True)
        for name, (file_format, _) in valid_files.items()
    ]
    expected += [
        (name.rpartition(".")[2], name, "refused", 0, 0, False)
        for name in corrupt_files
    ]
    statuses_df = ingested.files.selectExpr(
        *ingested.files.columns[:5], "reason IS NULL"
    )
    assert_same_rows(statuses_df, [*expected, ("csv", "head.csv", "read", 0, 0, True)])
    assert_same_rows(
        ingested.rows,
        [row for name in valid_files for row in values(make_records(name))],
    )
    written_df = read_table(spark, str(tmp_path / "out"), DECODED_ROWS).filter(
        "source_file = delivered_file"
    )
    assert written_df.count() == 2 * len(valid_files)


@pytest.mark.parametrize("command", ["load", "watch"])
def test_load_logs_each_export_and_its_source_sheets(spark, tmp_path, command):
    files = {
        "_feb.csv": as_csv(make_records("f")),
        "sub/.m.parquet": as_parquet(make_records("m")),
        "w.xlsx": as_workbook("w"),
    }
    inbox = write_files(
        tmp_path / "in", files | {".x.csv": as_csv(make_records("x")) + b"1,2"}
    )
    location = create_warehouse(spark, str(tmp_path / "plant")).root
    assert main([command, inbox, location]) == (
        EXIT_NEEDS_ATTENTION if command == "load" else 0
    )

    warehouse = Snapshot.open(spark, location)
    assert sorted(collect_rows(warehouse.read(JOB_ORDERS), "jo_number")) == [
        (f"{s}-{n}",) for s in "fmw" for n in (0, 1)
    ]
    assert_same_rows(
        warehouse.read(LOAD_LOG).selectExpr(
            "source_file", "rows_read", "passed", "substring_index(reason, ':', 1)"
        ),
        [
            *((name, 2, True, None) for name in ("f", "m", "w.xlsx")),
            *(
                (name, None, True, "export of 2 rows")
                for name in ("_feb.csv", "sub/.m.parquet")
            ),
            (".x.csv", None, False, "unreadable csv"),
        ],
    )


def test_read_delivery_enforces_explicit_format_and_accepts_single_file_path(
    spark, tmp_path
):
    inbox = write_files(
        tmp_path,
        {
            "_a.csv": as_csv(make_records("a")),
            "b.parquet": as_parquet(make_records("b")),
        },
    )
    files_df = read_delivery(spark, inbox, "parquet", Scratch(spark)).files
    assert dict(collect_rows(files_df, "file_name", "status")) == {
        "_a.csv": "refused",
        "b.parquet": "read",
    }
    assert_same_rows(
        read_delivery(spark, f"{inbox}/_a.csv", "any", Scratch(spark)).rows,
        values(make_records("a")),
    )


@pytest.mark.parametrize("count, part_bytes", [(2, 1), (30, 97), (3000, 1 << 20)])
def test_csv_splits_yield_each_record_once_regardless_of_boundaries(count, part_bytes):
    rows, parsed_rows = edge_case_records(count), []
    content = as_csv(rows).removesuffix(b"\r\n")
    for start in range(0, len(content), part_bytes):
        for batch in csv_rows(
            io.BytesIO(content),
            range(start, start + part_bytes),
            content.count(b'"', 0, start),
        ):
            parsed_rows += batch.to_pylist()
    assert values(parsed_rows) == values(rows)


def test_invalid_utf8_byte_raises_instead_of_decoding_as_nul():
    content = as_csv(make_sheet_rows({"lot_number": "\0"})).replace(b"Drum", b"Dr\xffm")
    with pytest.raises(ValueError, match="not UTF-8"):
        list(csv_rows(io.BytesIO(content), range(len(content)), 0))


@pytest.mark.parametrize("step", [1, 97, 1 << 20])
def test_multi_member_gzip_yields_each_record_once_regardless_of_chunk_size(step):
    content = as_csv(rows := edge_case_records(60))
    compressed = io.BytesIO(
        gzip.compress(content[:1000]) + gzip.compress(content[1000:])
    )
    assert values(
        [
            row
            for batch in gzipped_csv_rows(compressed, step)
            for row in batch.to_pylist()
        ]
    ) == values(rows)


def test_large_exports_are_split_across_tasks_and_rejected_atomically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decoding, "PART_BYTES", 40_000)
    rows = edge_case_records(300)
    scratch = RecordingScratch(spark)
    files = {
        "a.csv": as_csv(rows),
        "b.parquet": as_parquet(rows, row_group_size=20),
        "small.csv": as_csv(rows[:3]),
    }
    files |= make_workbooks(workbook_rows := make_records("book", 1500)) | {
        "torn.csv": as_csv(rows) + b"1,2",
        "film": bytes(99_000),
    }
    files |= {"c.csv.gz": gzip.compress(as_csv(rows), compresslevel=0)}
    delivery = read_delivery(spark, write_files(tmp_path, files), "any", scratch)
    assert min(len(files["book"]), len(files["c.csv.gz"])) > decoding.PART_BYTES
    assert_same_rows(delivery.rows, values(3 * rows + rows[:3] + workbook_rows))
    assert_same_rows(
        delivery.unreadable.select("source_file"), [("torn.csv",), ("film",)]
    )
    decoded_df = scratch.steps[-1].filter("source_row IS NOT NULL")
    task_counts_df = decoded_df.groupBy("delivered_file").agg(
        count_distinct("_metadata.file_name")
    )
    assert {name for name, count in collect_rows(task_counts_df) if count > 2} == {
        "a.csv",
        "b.parquet",
    }


def test_rejects_files_deleted_modified_or_not_read_after_listing(spark, tmp_path):
    scratch = Scratch(spark)
    content = as_csv(make_records("a"))
    listing_df = list_files(
        spark,
        write_files(tmp_path, {"gone.csv": content, "grown.csv": content}),
        scratch,
    )
    (tmp_path / "gone.csv").unlink()
    (tmp_path / "grown.csv").write_bytes(as_csv(make_records("a", 3)))
    reasons = dict(collect_rows(decode_delivery(listing_df, "any", scratch).unreadable))
    assert (
        "FileNotFoundError" in reasons["gone.csv"]
        and "changed since it was listed" in reasons["grown.csv"]
    )
    assert (
        collect_rows(reconcile(listing_df, empty_table(spark, DECODED_ROWS)), "reason")
        == [("listed but not read",)] * 2
    )


@pytest.mark.parametrize("read", [csv_rows, parquet_rows])
def test_storage_error_is_not_treated_as_file_corruption(read):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset, for the test")

    with pytest.raises(StorageError):
        list(
            read(
                io.BufferedReader(StoredFile(FailingStream(bytes(100)))),
                range(100),
                100,
            )
        )


def archive(spark, names, make_content=as_workbook):
    return make_df(
        spark,
        BATCH_WORKBOOKS,
        ({"source_file": name, "file_bytes": make_content(name)} for name in names),
    )


def test_landed_files_are_listed_in_parallel_and_backlog_is_materialized_once(
    spark, tmp_path
):
    names = sorted(f"{i}.xlsx" for i in range(1000))
    scratch = RecordingScratch(spark)
    land_files(archive(spark, names, str.encode), str(tmp_path))
    listing_df = list_files(spark, str(tmp_path), scratch)
    entries_per_task = [
        n
        for level_df in scratch.steps
        for _, n in collect_rows(level_df.groupBy("_metadata.file_name").count())
    ]
    assert max(entries_per_task) <= max(
        256, 1500 / spark.sparkContext.defaultParallelism
    )

    scratch.steps.clear()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deliveries = [
            sorted(row.source_file for row in files_df.collect())
            for files_df in split_into_deliveries(listing_df, 300, scratch)
        ]
    assert (
        deliveries == [names[start : start + 300] for start in range(0, 1000, 300)]
        and len(scratch.steps) == 1
    )


def test_idle_scan_skips_load_log_and_overwritten_file_is_reloaded(spark, tmp_path):
    def run_and_get_tables_read() -> list:
        with patch.object(
            Snapshot, "read", autospec=True, side_effect=Snapshot.read
        ) as read_spy:
            watch_workbooks(
                spark, inbox, location, make_cleaning_lists(spark)
            ).awaitTermination()
        return [call.args[1] for call in read_spy.call_args_list]

    inbox = str(tmp_path / "in")
    location = create_warehouse(spark, str(tmp_path / "plant")).root
    land_files(archive(spark, ["a.xlsx", "_SUCCESS"], str.encode), inbox)
    assert LOAD_LOG in run_and_get_tables_read()
    assert run_and_get_tables_read() == []
    write_files(tmp_path / "in", {"a.xlsx": as_workbook("a.xlsx")})
    assert LOAD_LOG in run_and_get_tables_read()
    load_log_df = Snapshot.open(spark, location).read(LOAD_LOG)
    assert dict(collect_rows(load_log_df, "source_file", "passed")) == {
        "a.xlsx": True,
        "_SUCCESS": False,
    }


def test_file_landed_between_scans_loads_without_listing_and_idle_stream_runs_no_job(
    spark, tmp_path, monkeypatch
):
    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while Snapshot.open(spark, location).version < version:
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline

    inbox = str(tmp_path / "in")
    location = create_warehouse(spark, str(tmp_path / "plant")).root
    listing_calls = []
    monkeypatch.setattr(
        inbox_news,
        "list_files",
        lambda *args: listing_calls.append(args) or list_files(*args),
    )
    write_files(tmp_path / "in", {"by hand": as_workbook("by hand")})
    query = watch_workbooks(
        spark,
        inbox,
        location,
        make_cleaning_lists(spark),
        Pace("50 milliseconds"),
        sweep_seconds=3600,
    )
    try:
        wait_for_version(2)
        land_files(archive(spark, ["landed é"]), inbox)
        wait_for_version(3)
        query.processAllAvailable()
        assert not query.awaitTermination(1)
    finally:
        query.stop()
    assert (
        len(listing_calls) == 1
        and sum(progress["numInputRows"] for progress in query.recentProgress) == 2
    )
    assert Snapshot.open(spark, location).read(JOB_ORDERS).count() == 4


def test_track_reports_hidden_files_skipped_by_stream(spark, tmp_path, capsys):
    make_df(spark, BATCH_SHEET, make_records("seen")).write.parquet(
        str(tmp_path / "in")
    )
    inbox = write_files(
        tmp_path / "in", {"_late/rows.parquet": as_parquet(make_records("unseen"))}
    )
    assert (
        main(["track", inbox, str(tmp_path / "out"), "sheet-quality"])
        == EXIT_NEEDS_ATTENTION
    )
    assert "_late/rows.parquet|hidden by its name" in capsys.readouterr().out
