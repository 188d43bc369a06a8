"""Change detection between two warehouse snapshots. Data files are immutable, so files in both are skipped."""

from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotwise.operators.lookups import KeyLookup
from lotwise.operators.rows import union_all
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import run_concurrently
from lotwise.schemas import BATCH_TABLES, FACT, JOB_ORDERS, Table
from lotwise.sources.snapshots import Folder, Snapshot
from lotwise.star import Star

# The keys, other than `jo_id`, that must be unique across all batches.
_DIFF_KEYS = {JOB_ORDERS: "jo_number", FACT: "fact_id"}


def _exclusive_files(snapshot: Snapshot, other: Snapshot, table: Table) -> list[Folder]:
    """Return the table's files that are in `snapshot` but not in `other`, grouped by folder."""
    other_folders = {folder.path: folder for folder in other.folders(table)}
    folders = []
    for folder in snapshot.folders(table):
        if folder.path not in other_folders:
            folders.append(folder)
        elif folder != (other_folder := other_folders[folder.path]) and (
            files := snapshot.files(table, folder) - other.files(table, other_folder)
        ):
            folders.append(folder._replace(files=sorted(files)))
    return folders


class _TableDiff(NamedTuple):
    """A table's folders of only new rows, and its other changed rows with their net row count `change`."""

    appended: list[Folder]
    exchanged: DataFrame


def _with_change_count(df: DataFrame, change: int) -> DataFrame:
    return df.withColumn("change", lit(change).cast("long"))


def _diff_table(before: Snapshot, after: Snapshot, table: Table) -> _TableDiff:
    """Diff a table between snapshots. If one upsert explains all removed files, rows it only copied are skipped."""
    removed = _exclusive_files(before, after, table)
    added = _exclusive_files(after, before, table)
    rewrite = after.last_rewrite(table)
    only_whole_folders = all(folder in after.folders(table) for folder in added)
    if only_whole_folders and not removed:
        return _TableDiff(added, _with_change_count(after.read(table, []), 1))

    def list_files(folders: Sequence[Folder]) -> dict[str, set[str]]:
        return {folder.path: before.files(table, folder) for folder in folders}

    removed_df = before.read(table, removed)
    if (
        only_whole_folders
        and rewrite
        and rewrite.result in added
        and list_files(rewrite.outdated) == list_files(removed)
    ):
        appended = [folder for folder in added if folder != rewrite.result]
        added_df = after.read(table, [rewrite.offered])
        removed_df = KeyLookup(added_df.select(table.id_column)).rows_in(removed_df)
    else:
        appended, added_df = [], after.read(table, added)
    grouped = (
        _with_change_count(added_df, 1)
        .unionByName(_with_change_count(removed_df, -1))
        .groupBy(*table.schema.names)
    )
    return _TableDiff(
        appended, grouped.agg(F.sum("change").alias("change")).filter("change <> 0")
    )


def changed_rows(
    before: Snapshot, after: Snapshot, table: Table, with_appended: bool = True
) -> DataFrame:
    """Return inserted and deleted rows with their net row count `change`. An update is a delete plus an insert.

    Rows that only moved between files are excluded. If `with_appended` is False, rows known to have new keys are
    skipped without being read; all updated rows are still returned.
    """
    appended, row_changes = _diff_table(before, after, table)
    return (
        row_changes.unionByName(_with_change_count(after.read(table, appended), 1))
        if with_appended
        else row_changes
    )


def _read_excluding_folders(
    snapshot: Snapshot, table: Table, excluded: Sequence[Folder]
) -> DataFrame:
    return snapshot.read(
        table, [folder for folder in snapshot.folders(table) if folder not in excluded]
    )


def _filter_to_batches(
    snapshot: Snapshot,
    jo_ids: DataFrame,
    appended: dict[Table, list[Folder]],
    scratch: Scratch,
) -> Star:
    """Return a star schema with job orders and fact rows filtered to `jo_ids`, plus any with a null `jo_id`.

    The `appended` folders contain only such rows, so they are copied without a lookup or a shuffle.
    """
    full_lookup = KeyLookup(jo_ids)

    def filter_table(table: Table) -> DataFrame:
        appended_folders = appended.get(table, [])
        existing_df = _read_excluding_folders(snapshot, table, appended_folders)
        lookup = full_lookup
        if not lookup.is_small:
            # New batches have higher ids than existing ones, so they would only make the prefilter less selective.
            (max_id,) = existing_df.agg(F.max("jo_id")).first()
            lookup = KeyLookup(jo_ids.filter(col("jo_id") <= lit(max_id)))
        matched_df = (
            lookup.rows_in(existing_df)
            .unionByName(existing_df.filter("jo_id IS NULL"))
            .hint("rebalance")
        )
        return scratch.keep(
            matched_df.unionByName(snapshot.read(table, appended_folders))
        )

    filtered = dict(
        zip(
            BATCH_TABLES,
            run_concurrently(
                snapshot.spark, (partial(filter_table, table) for table in BATCH_TABLES)
            ),
        )
    )
    return Star(
        lambda table: filtered[table] if table in filtered else snapshot.read(table)
    )


class ChangedBatches:
    """The batches that differ between two snapshots. Each view is a small star schema with full dimension tables."""

    def __init__(self, before: Snapshot, after: Snapshot, scratch: Scratch):
        self._before = before
        self._after = after
        self._scratch = scratch
        self._appended: dict[Table, list[Folder]] = {}
        self._exchanged: dict[Table, DataFrame] = {}

        def compare_table(table: Table) -> DataFrame:
            appended, row_changes = _diff_table(before, after, table)
            changed_keys = scratch.keep(
                row_changes.select("jo_id", _DIFF_KEYS[table], "change")
            )
            self._appended[table], self._exchanged[table] = appended, changed_keys
            return changed_keys.select("jo_id").union(
                after.read(table, appended).select("jo_id")
            )

        changed_ids = run_concurrently(
            after.spark, (partial(compare_table, table) for table in _DIFF_KEYS)
        )
        self.ids = scratch.keep(union_all(changed_ids).distinct())

    @cached_property
    def before(self) -> Star:
        """The changed batches as of the earlier snapshot."""
        return _filter_to_batches(self._before, self.ids, {}, self._scratch)

    @cached_property
    def after(self) -> Star:
        """The changed batches as of the later snapshot."""
        return _filter_to_batches(self._after, self.ids, self._appended, self._scratch)

    def after_with_rivals(self) -> Star:
        """Return `after` plus any other batch whose job order number or fact id conflicts with a newly added one.

        Any constraint violation that the change introduced in the job order or fact table also shows in this subset.
        """

        def find_matching_ids(table: Table, key: str) -> DataFrame:
            appended = self._appended[table]
            net_inserts = (
                self._exchanged[table]
                .groupBy(key)
                .agg(F.sum("change").alias("change"))
                .filter("change > 0")
            )
            added_keys = self._scratch.keep(net_inserts.select(key)).union(
                self._after.read(table, appended).select(key)
            )
            existing_df = _read_excluding_folders(self._after, table, appended)
            return (
                KeyLookup(added_keys, sift=key != table.id_column)
                .rows_in(existing_df)
                .select("jo_id")
            )

        matched_ids = run_concurrently(
            self._after.spark,
            (partial(find_matching_ids, *item) for item in _DIFF_KEYS.items()),
        )
        conflicting_ids = self._scratch.keep(
            union_all(matched_ids).join(self.ids, "jo_id", "left_anti").distinct()
        )
        if conflicting_ids.isEmpty():
            return self.after
        return _filter_to_batches(
            self._after, self.ids.union(conflicting_ids), self._appended, self._scratch
        )
