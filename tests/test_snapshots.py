"""Tests for merge operators and atomic snapshot commits."""

import shutil
from dataclasses import replace

import pytest
from pyspark import TaskContext

from lotwise.operators.merge import merge_offered, merge_table, generate_surrogate_id
from lotwise.schemas import LONG, TEXT, Table, schema_of
from lotwise.sources import snapshots
from lotwise.sources.snapshots import ConcurrentWriteError, Snapshot
from lotwise.sources.tables import write_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df

LOTS = Table(
    "lots", schema_of(id=LONG, name=TEXT, note=TEXT), key=("name",), id_column="id"
)


def make_lots(spark, *rows):
    return make_df(spark, LOTS, (dict(zip(LOTS.schema.names, row)) for row in rows))


def test_upsert_overwrites_with_nulls_and_preserves_ids_and_unmatched_rows(spark):
    target_df = make_lots(
        spark, (1, "erased", "old"), (2, "same", None), (3, "untouched", "old")
    )
    source_df = make_lots(
        spark, (7, "erased", None), (8, "same", None), (9, "new", "fresh")
    )
    expected = [
        (1, "erased", None, "updated"),
        (2, "same", None, "unchanged"),
        (9, "new", "fresh", "inserted"),
    ]
    assert_same_rows(
        merge_table(target_df, source_df, ["name"], ["note"]),
        [*expected, (3, "untouched", "old", None)],
    )
    assert_same_rows(
        merge_offered(target_df, source_df, ["name"], ["note"]).drop("previous"),
        expected,
    )


def test_merge_without_update_columns_is_insert_only(spark):
    source_df = make_lots(spark, (None, "a", "new"), (None, "b", "new")).drop("id")
    merged_df = merge_table(make_lots(spark, (1, "a", "old")), source_df, ["name"])
    assert_same_rows(
        merged_df, [(1, "a", "old", "unchanged"), (None, "b", "new", "inserted")]
    )


def test_surrogate_ids_stay_unique_across_task_retries(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("executor lost, for the test")

    names_df = spark.range(4000).selectExpr("string(id) AS name").repartition(4, "name")
    txn = Snapshot.open(spark, str(tmp_path)).begin()
    txn.append(
        LOTS,
        names_df.mapInArrow(fail_once, names_df.schema).withColumn(
            "id", generate_surrogate_id(100)
        ),
    )
    snapshot = txn.commit()
    written_df = snapshot.read(LOTS)
    assert collect_rows(
        written_df, "count(*)", "count(DISTINCT id)", "count(DISTINCT name)"
    ) == [(4000, 4000, 4000)]
    assert collect_rows(written_df, "min(id)", "max(id)") == [
        (101, snapshot.highest_id(LOTS))
    ]
    assert snapshot.folders(LOTS)[0].rows == 4000


def test_uncommitted_writes_are_isolated_and_old_versions_stay_readable(
    spark, tmp_path
):
    root = str(tmp_path)
    first_txn = Snapshot.open(spark, root).begin()
    first_txn.append(LOTS, make_lots(spark, (1, "a", "old")))
    assert collect_rows(first_txn.read(LOTS)) == [(1, "a", "old")]
    assert collect_rows(Snapshot.open(spark, root).read(LOTS)) == []
    second_txn = first_txn.commit().begin()
    second_txn.upsert(LOTS, make_lots(spark, (1, "a", "new")))
    second_txn.commit()
    assert collect_rows(Snapshot.open(spark, root).read(LOTS)) == [(1, "a", "new")]
    assert collect_rows(Snapshot.open(spark, root, version=1).read(LOTS)) == [
        (1, "a", "old")
    ]


def test_only_first_concurrent_commit_succeeds(spark, tmp_path):
    first_txn, second_txn = (
        Snapshot.open(spark, str(tmp_path)).begin() for _ in range(2)
    )
    first_txn.append(LOTS, make_lots(spark, (1, "one", None)))
    second_txn.append(LOTS, make_lots(spark, (1, "other", None)))
    first_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        second_txn.commit()
    assert collect_rows(Snapshot.open(spark, str(tmp_path)).read(LOTS), "name") == [
        ("one",)
    ]


def test_small_upserts_are_compacted_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 4)
    expected = {lot_id: (lot_id, f"lot {lot_id}", None) for lot_id in range(200)}
    txn = Snapshot.open(spark, str(tmp_path)).begin()
    txn.append(LOTS, make_lots(spark, *expected.values()))
    (large_folder,) = txn.commit().folders(LOTS)
    for step in range(12):
        updates = {
            lot_id: (lot_id, f"lot {lot_id}", f"step {step}")
            for lot_id in (200 + step % 3, 300 + step)
        }
        expected |= updates
        txn = Snapshot.open(spark, str(tmp_path)).begin()
        txn.upsert(LOTS, make_lots(spark, *updates.values()))
        assert len(txn.commit().folders(LOTS)) <= 4
    latest_snapshot = Snapshot.open(spark, str(tmp_path))
    assert (
        latest_snapshot.version == 13
        and latest_snapshot.folders(LOTS)[0] == large_folder
    )
    assert_same_rows(latest_snapshot.read(LOTS), expected.values())


@pytest.mark.parametrize("taken_over", [False, True])
def test_upsert_rewrites_only_affected_files_regardless_of_table_location(
    spark, tmp_path, taken_over
):
    table = replace(LOTS, partition_by=("note",))
    root = tmp_path / "odd = 100% é"
    expected = {
        lot_id: (lot_id, f"lot {lot_id}", f"shelf {lot_id // 10}")
        for lot_id in range(40)
    }
    txn = Snapshot.open(spark, str(root)).begin()
    if taken_over:
        write_table(
            make_lots(spark, *expected.values()).coalesce(1),
            str(tmp_path / "old lots"),
            ["note"],
        )
        txn.take_over(table, str(tmp_path / "old lots"))
    else:
        txn.append(table, make_lots(spark, *expected.values()).coalesce(1))
    initial_snapshot = txn.commit()
    for lot_id in (3, 17):
        expected[lot_id] = (lot_id, "moved", "shelf 9")
        txn = Snapshot.open(spark, str(root)).begin()
        txn.upsert(table, make_lots(spark, expected[lot_id]))
        latest_snapshot = txn.commit()

    assert (
        len(
            set(initial_snapshot.read(table).inputFiles())
            & set(latest_snapshot.read(table).inputFiles())
        )
        == 2
    )
    copied_snapshot = Snapshot.open(
        spark, str(shutil.copytree(root, tmp_path / "copy"))
    )
    assert_same_rows(copied_snapshot.read(table), expected.values())
