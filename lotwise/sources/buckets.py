"""Bucketed copies of the job order and fact tables, for computing per-batch measures without a shuffle.

Losses, lead times and final results need each batch's rows co-located. Bucketing does that shuffle once for all
later reports. The base tables are not bucketed because hashing would scatter each day's batches across all files, so
every correction would rewrite them all. A copy is valid until a batch changes; readers then use the base tables.
"""

import json
import uuid
from functools import partial
from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame

from lotwise.runtime.files import SharedPath
from lotwise.runtime.session import run_concurrently
from lotwise.schemas import BATCH_TABLES, FACT, Table
from lotwise.sources.snapshots import Snapshot
from lotwise.star import Star

_FACT_ROWS_PER_BUCKET = 5_000_000


def _digest(value: object) -> str:
    return sha256(repr(value).encode()).hexdigest()[:32]


def _bucket_manifest_path(snapshot: Snapshot) -> SharedPath:
    """Return the manifest path for the snapshot's completed bucketed copy, named by a hash of the source file list."""
    return SharedPath(
        snapshot.spark,
        f"{snapshot.root}/buckets/{_digest(list(map(snapshot.folders, BATCH_TABLES)))}.json",
    )


def _catalog_entry(snapshot: Snapshot, copy_id: str, table: Table) -> tuple[str, str]:
    """Return the session catalog name and storage location of a bucketed table."""
    location = str(
        SharedPath(snapshot.spark, f"{snapshot.root}/buckets/{copy_id}/{table.name}")
    )
    return f"lotwise_{table.name}_{_digest(location)}", location


def bucket_batches(snapshot: Snapshot, buckets: int | None = None) -> None:
    """Write copies of the job order and fact tables bucketed by `jo_id`, unless they already exist.

    Both tables get the same number of buckets, with one file per bucket. The default is one bucket per few million
    fact rows, and at least one per core.
    """
    if _bucket_manifest_path(snapshot).exists():
        return
    cores = snapshot.spark.sparkContext.defaultParallelism
    copy_id = uuid.uuid4().hex
    buckets = buckets or max(
        cores, ceil(snapshot.read(FACT).count() / _FACT_ROWS_PER_BUCKET)
    )

    def write_table(table: Table) -> None:
        name, location = _catalog_entry(snapshot, copy_id, table)
        writer = (
            snapshot.read(table)
            .repartition(buckets, "jo_id")
            .write.bucketBy(buckets, "jo_id")
            .sortBy("jo_id")
        )
        writer.saveAsTable(name, format="parquet", path=location)

    run_concurrently(
        snapshot.spark, (partial(write_table, table) for table in BATCH_TABLES)
    )
    _bucket_manifest_path(snapshot).publish_text(
        json.dumps({"copy": copy_id, "buckets": buckets})
    )


def bucketed_star(snapshot: Snapshot) -> Star | None:
    """Return a star schema backed by the snapshot's bucketed copy, if any, registering missing catalog tables."""
    if not (manifest_path := _bucket_manifest_path(snapshot)).exists():
        return None
    manifest = json.loads(manifest_path.read_text())

    def read_table(table: Table) -> DataFrame:
        if table not in BATCH_TABLES:
            return snapshot.read(table)
        name, location = _catalog_entry(snapshot, manifest["copy"], table)
        layout = f"USING parquet CLUSTERED BY (jo_id) SORTED BY (jo_id) INTO {manifest['buckets']:d} BUCKETS"
        ddl = f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) {layout} LOCATION :location"
        snapshot.spark.sql(ddl, {"location": location})
        return snapshot.spark.table(name)

    return Star(read_table)
