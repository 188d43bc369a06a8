"""Process inbox files that are not yet recorded in a committed ingestion log."""

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import batched, chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, spark_partition_id, xxhash64

from lotwise.operators.merge import generate_surrogate_id
from lotwise.operators.rows import join_null_safe
from lotwise.runtime.files import SharedPath
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import Table
from lotwise.sources.snapshots import Snapshot
from lotwise.streaming.inbox import list_candidate_files

FILE_VERSION = ("source_file", "file_size", "modified_ns")

# Given a snapshot and a materialized file listing, commits the next snapshot with each file's status in its log.
type TakeFiles = Callable[[Snapshot, DataFrame, Scratch], Snapshot]


def split_into_deliveries(
    pending_files: DataFrame, max_files: int | None, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield any pending files in name order, `max_files` at a time, or in one unsorted chunk if there is no limit.

    The listing is sorted, numbered and materialized once. IDs are consecutive within a partition, so each partition's
    minimum and maximum ID are enough to compute the chunk boundaries.
    """
    if not max_files:
        if not (files := scratch.keep(pending_files)).isEmpty():
            yield files
        return
    id_columns = {"task": spark_partition_id(), "n": generate_surrogate_id(0)}
    backlog = scratch.keep(pending_files.orderBy("source_file").withColumns(id_columns))
    id_ranges = sorted(backlog.groupBy("task").agg(F.min("n"), F.max("n")).collect())
    for ids in batched(
        chain.from_iterable(
            range(min_id, max_id + 1) for _, min_id, max_id in id_ranges
        ),
        max_files,
    ):
        yield backlog.filter(col("n").between(ids[0], ids[-1])).drop("task", "n")


def _fingerprint(files: DataFrame) -> tuple:
    """Compute an order-independent fingerprint of a file listing."""
    hashes = (bit_xor(xxhash64(lit(seed), *FILE_VERSION)) for seed in range(2))
    return tuple(files.agg(count("*"), *hashes).first())


def _processed_marker_path(
    snapshot: Snapshot, log_table: Table, fingerprint: tuple
) -> SharedPath:
    """Return the path of the marker indicating that this version of the log covers every file in the listing."""
    digest = sha256(
        repr((fingerprint, snapshot.folders(log_table))).encode()
    ).hexdigest()
    return SharedPath(snapshot.spark, f"{snapshot.root}/_streams/all-logged/{digest}")


def process_backlog(
    snapshot: Snapshot,
    log_table: Table,
    inbox: str,
    event: Row,
    max_files: int | None,
    ingest: TakeFiles,
) -> None:
    """Call `ingest` on files not yet logged with their current size and modification time, `max_files` at a time.

    The inbox `event` determines the candidate files. A previously processed listing is skipped without reading the log.
    """
    with Scratch(snapshot.spark) as scratch:
        candidates = list_candidate_files(snapshot.spark, inbox, event, scratch)
        if _processed_marker_path(
            snapshot, log_table, fingerprint := _fingerprint(candidates)
        ).exists():
            return
        for files in split_into_deliveries(
            join_null_safe(
                candidates, snapshot.read(log_table), FILE_VERSION, "left_anti"
            ),
            max_files,
            scratch,
        ):
            with Scratch(snapshot.spark) as delivery_scratch:
                snapshot = ingest(snapshot, files, delivery_scratch)
    _processed_marker_path(snapshot, log_table, fingerprint).publish_text("")
