"""Land archived files in an inbox and publish an arrival manifest.

Files are sharded across 256 subdirectories by a hash of their name, so they can be listed in parallel. Each landing is
recorded as a numbered *arrival* with its own listing, so a stream can discover new files without scanning the inbox.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwise.runtime.files import SharedPath, last_number
from lotwise.sources.folders import (
    SIDECAR_FILE_PATTERN,
    LISTING_SCHEMA,
    LANDING_DIR,
    GENERATED_PREFIX,
    entry_batches,
    latest_versions,
    open_folder,
)

_PORTABLE_NAME = re.compile(
    r"(?![.]*\Z|[.]lotwise)[\w .,()+=~$&-]{1,200}(?<![ .])", re.ASCII
)


def _arrival_manifest_path(arrival_number: int) -> str:
    return f"{LANDING_DIR}/arrivals/{arrival_number:09d}"


def _write_files(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[tuple]:
    filesystem = open_folder(uri)
    staging_path = f"{LANDING_DIR}/{uuid.uuid4().hex}"
    created_shards = set()

    def write_atomically(path: str, content: bytes) -> fs.FileInfo:
        with filesystem.open_output_stream(staging_path) as file:
            file.write(content)
        filesystem.move(staging_path, path)
        return filesystem.get_file_info(path)

    for batch in batches:
        for name, content in zip(batch["source_file"].to_pylist(), batch["file_bytes"]):
            hashed_name = GENERATED_PREFIX + sha256(name.encode()).hexdigest()
            if (
                shard := hashed_name[: len(GENERATED_PREFIX) + 2]
            ) not in created_shards:
                filesystem.create_dir(shard)
                created_shards.add(shard)
            is_safe_name = _PORTABLE_NAME.fullmatch(
                name
            ) and not SIDECAR_FILE_PATTERN.fullmatch(name)
            if not is_safe_name:
                write_atomically(f"{LANDING_DIR}/{hashed_name}", name.encode())
            file_info = write_atomically(
                f"{shard}/{name if is_safe_name else hashed_name}",
                content.as_py() or b"",
            )
            yield name, file_info.size, file_info.mtime_ns, uri, file_info.path


def land_files(archive_df: DataFrame, inbox_dir: str) -> int:
    """Write each archive row's `file_bytes` to a file in the inbox and return the number of files written.

    `list_files` reports each file under its `source_file`. Names that a filesystem might reject or misinterpret are
    replaced by their hash, and the original name is stored in a metadata file. Writes are atomic per file and
    idempotent: a retried task writes the same bytes to the same paths.
    """
    spark = archive_df.sparkSession
    listing_path = f"{LANDING_DIR}/listings/{uuid.uuid4().hex}"
    metrics = Observation()
    uri = str(SharedPath(spark, inbox_dir))
    SharedPath(spark, f"{uri}/{LANDING_DIR}").make_folder()
    files_df = archive_df.select("source_file", "file_bytes")
    entries_df = files_df.mapInArrow(
        lambda batches: entry_batches(_write_files(batches, uri)), LISTING_SCHEMA
    )
    entries_df.observe(metrics, F.count("*").alias("files")).write.parquet(
        f"{uri}/{listing_path}"
    )
    for arrival_number in count(last_arrival(uri) + 1):
        with suppress(FileExistsError):
            SharedPath(
                spark, f"{uri}/{_arrival_manifest_path(arrival_number)}"
            ).publish_text(listing_path)
            return metrics.get["files"]


def last_arrival(uri: str) -> int:
    """Return the inbox's latest arrival number, or 0 if there is none, without listing any directory."""
    filesystem = open_folder(uri)
    return last_number(
        lambda number: filesystem.get_file_info(_arrival_manifest_path(number)).is_file
    )


def arrived_files(
    spark: SparkSession, inbox_dir: str, arrival_numbers: range
) -> DataFrame:
    """Return the deduplicated file listing (LISTING_SCHEMA) for one or more arrivals."""
    listing_paths = (
        f"{inbox_dir}/{SharedPath(spark, f'{inbox_dir}/{_arrival_manifest_path(number)}').read_text()}"
        for number in arrival_numbers
    )
    return latest_versions(spark.read.schema(LISTING_SCHEMA).parquet(*listing_paths))
