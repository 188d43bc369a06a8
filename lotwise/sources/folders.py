"""Distributed directory listing that accounts for every delivered file.

Spark's built-in file sources skip empty files and names starting with `_` or `.`, but real deliveries include both.
Tasks use Arrow filesystems, so the directory may be on a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from lotwise.operators.dedupe import keep_last
from lotwise.operators.rows import union_all
from lotwise.runtime.files import SharedPath
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import LONG, TEXT, schema_of

# `path` is relative to `folder`. `source_file` is null for subdirectories.
LISTING_SCHEMA = schema_of(
    source_file=TEXT, file_size=LONG, modified_ns=LONG, folder=TEXT, path=TEXT
)
# The only subdirectory excluded from listings. It holds staged files and landing metadata.
LANDING_DIR = ".lotwise-landing"
# Prefix for names generated during landing: shard directories and hashed file names.
GENERATED_PREFIX = "%%"
# Hadoop sidecar files: success markers and checksums. No other files are skipped.
SIDECAR_FILE_PATTERN = re.compile(r"_SUCCESS|\..+\.crc")

_SHARDED_PATH_PATTERN = re.compile(f"{GENERATED_PREFIX}[0-9a-f]{{2}}/([^/]+)")
_ENTRY_TYPE_FILTERS = {
    "subfolder": "source_file IS NULL",
    "landed": "source_file <> path",
    "other": "source_file = path",
}
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 200


def open_folder(uri: str) -> fs.FileSystem:
    """Return an Arrow filesystem rooted at the given Hadoop URI."""
    if uri.startswith("file:"):
        return fs.SubTreeFileSystem(uri.removeprefix("file:"), fs.LocalFileSystem())
    scheme, _, host, path = f"{uri}/".replace("s3a://", "s3://", 1).split("/", 3)
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}//{host}")
    return fs.SubTreeFileSystem(f"{root}/{path}", filesystem)


def entry_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Convert LISTING_SCHEMA tuples to Arrow record batches for `mapInArrow`."""
    for rows in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_arrays(
            list(zip(*rows)), schema=to_arrow_schema(LISTING_SCHEMA)
        )


def _resolve_original_name(filesystem: fs.FileSystem, path: str) -> str:
    name = (
        shard_match[1]
        if (shard_match := _SHARDED_PATH_PATTERN.fullmatch(path))
        else path
    )
    if name.startswith(GENERATED_PREFIX):
        with suppress(FileNotFoundError), filesystem.open_input_file(
            f"{LANDING_DIR}/{name}"
        ) as file:
            return file.read().decode()
    return name


def _list_children(dir_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the immediate children of each directory. If a path is a file, yield the file itself."""
    get_filesystem = cache(open_folder)
    for uri, path in (
        row.values() for batch in dir_batches for row in batch.to_pylist()
    ):
        filesystem = get_filesystem(uri)
        path_info = filesystem.get_file_info(path)
        selector = fs.FileSelector(path, allow_not_found=True)
        for entry in (
            [path_info] if path_info.is_file else filesystem.get_file_info(selector)
        ):
            if entry.type == fs.FileType.Directory:
                if entry.base_name != LANDING_DIR:
                    yield None, None, None, uri, entry.path
            elif not SIDECAR_FILE_PATTERN.fullmatch(entry.base_name):
                yield _resolve_original_name(
                    filesystem, entry.path
                ), entry.size, entry.mtime_ns, uri, entry.path


def latest_versions(files_df: DataFrame) -> DataFrame:
    """Deduplicate a listing by `source_file`, keeping the most recently modified file, whether landed or not."""
    return keep_last(files_df, ["source_file"], order_by=["modified_ns"])


def list_files(spark: SparkSession, location: str, scratch: Scratch) -> DataFrame:
    """List a directory recursively, or a single file, as LISTING_SCHEMA rows. `source_file` is the relative path.

    The traversal is breadth-first. Each level's subdirectories are distributed across tasks and the results are
    materialized, so file names never pass through the driver and the listing is stable across reads.
    """
    root = SharedPath(spark, location)
    root.require("inbox")
    uri, _, path = str(root).rpartition("/") if root.is_file() else (str(root), "", "")
    dirs_df = spark.range(1, numPartitions=1).select(
        lit(uri).alias("folder"), lit(path).alias("path")
    )
    level_dfs, type_counts = [], Counter()
    while True:
        metrics = Observation()
        entries_df = dirs_df.mapInArrow(
            lambda batches: entry_batches(_list_children(batches)), LISTING_SCHEMA
        )
        count_exprs = (
            count_if(expr(condition)).alias(name)
            for name, condition in _ENTRY_TYPE_FILTERS.items()
        )
        level_dfs.append(scratch.keep(entries_df.observe(metrics, *count_exprs)))
        type_counts.update(metrics.get)
        if not (num_dirs := metrics.get["subfolder"]):
            files_df = union_all(level_dfs).filter("source_file IS NOT NULL")
            return (
                latest_versions(files_df)
                if type_counts["landed"] and type_counts["other"]
                else files_df
            )
        num_tasks = min(
            num_dirs,
            max(spark.sparkContext.defaultParallelism, num_dirs // _FOLDERS_PER_TASK),
        )
        dirs_df = (
            level_dfs[-1]
            .filter(_ENTRY_TYPE_FILTERS["subfolder"])
            .select("folder", "path")
            .repartition(num_tasks)
        )
