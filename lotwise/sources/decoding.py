"""Distributed decoding of input files. Each Spark task opens and validates the files assigned to it.

Each file produces either all of its rows or a single error row. Large exports are split across tasks, including CSV
files with multiline fields: a first pass counts the quotes in every split to locate record boundaries.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lotwise.runtime.scratch import Scratch
from lotwise.schemas import DECODED_ROWS, LINEAGE
from lotwise.sources.exports import QUOTE, csv_rows, gzipped_csv_rows, parquet_rows
from lotwise.sources.folders import open_folder
from lotwise.sources.workbooks import workbook_rows

WORKBOOK = "workbook"
CSV = "csv"
PARQUET = "parquet"
# Maximum split size, and the approximate total input size per task. A file up to this size is read by one task.
PART_BYTES = 16 << 20

# Magic bytes of gzip files, zip archives (such as workbooks) and Parquet files.
_GZIP_MAGIC = b"\x1f\x8b"
_SIGNATURES = {_GZIP_MAGIC: CSV, b"PK\x03\x04": WORKBOOK, b"PAR1": PARQUET}
_ARROW_SCHEMA = to_arrow_schema(DECODED_ROWS.schema)
_ROWS_PER_BATCH = 5_000
_MAX_BUFFERED_BYTES = 128 << 20


class StorageError(Exception):
    """A possibly transient file system error. It fails the task so that Spark retries, without rejecting the file."""


class StoredFile(io.RawIOBase):
    """A file wrapper that raises StorageError on read failures, to distinguish them from decoding errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(error) from error


class _FileSplit(NamedTuple):
    folder: str
    path: str
    source_file: str
    file_size: int
    start: int
    stop: int
    quotes_before: int


def _iter_splits(
    listings: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_FileSplit, Callable[[], pa.NativeFile]]]:
    """Yield each split with a callable that opens its file."""
    get_filesystem = cache(open_folder)
    for part in (
        _FileSplit(**row) for listing in listings for row in listing.to_pylist()
    ):
        yield part, partial(get_filesystem(part.folder).open_input_file, part.path)


def _detect_format(leading_bytes: bytes, name: str) -> str:
    """Detect the file format from its content, falling back to the file extension."""
    for signature, file_format in _SIGNATURES.items():
        if leading_bytes.startswith(signature):
            return file_format
    if all(column.encode() in leading_bytes.partition(b"\n")[0] for column in LINEAGE):
        return CSV
    return next(
        (
            extension
            for extension in (CSV, PARQUET)
            if name.lower().endswith(f".{extension}")
        ),
        WORKBOOK,
    )


def _read_split(
    file: BinaryIO, file_format: str, part: _FileSplit
) -> Iterator[pa.RecordBatch]:
    if file.seek(0, io.SEEK_END) != part.file_size:
        raise ValueError("the file has changed since it was listed")
    file.seek(0)
    if file_format == CSV and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        yield from gzipped_csv_rows(file) if part.start == 0 else ()
    elif file_format == CSV:
        yield from csv_rows(file, range(part.start, part.stop), part.quotes_before)
    elif file_format == PARQUET:
        yield from parquet_rows(file, range(part.start, part.stop), part.file_size)
    elif part.start == 0:
        # Fetch a small workbook in one request. A large file could contain anything, so never load it all into memory.
        yield from workbook_rows(
            file.read(part.stop) if part.stop == part.file_size else file,
            part.source_file,
        )


def _read_validated(
    read_batches: Callable[[], Iterator[pa.RecordBatch]],
) -> Iterable[pa.RecordBatch]:
    """Return the record batches only after all decode successfully. Re-read them if they exceed the buffer limit."""
    buffered, total_bytes = [], 0
    for batch in read_batches():
        if (
            total_bytes := total_bytes + batch.get_total_buffer_size()
        ) <= _MAX_BUFFERED_BYTES:
            buffered.append(batch)
    return buffered if total_bytes <= _MAX_BUFFERED_BYTES else read_batches()


def _decode_split(
    part: _FileSplit, open_file: Callable[[], pa.NativeFile], expected: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield either all rows of a split or, if it is empty or unreadable, one placeholder row with any error."""
    file_format = expected or _detect_format(b"", part.source_file)

    def make_placeholder(error: Exception | None) -> pa.RecordBatch:
        error_message = error and f"{type(error).__name__}: {error}"
        row = {
            "delivered_file": part.source_file,
            "file_format": file_format,
            "problem": error_message,
        }
        return pa.RecordBatch.from_pylist([row], _ARROW_SCHEMA)

    try:
        native_file = open_file()
    except (FileNotFoundError, PermissionError) as error:
        yield make_placeholder(error)
        return
    with native_file:
        file = io.BufferedReader(StoredFile(native_file))
        file_format = expected or _detect_format(file.peek(), part.source_file)
        # A corrupt file can raise almost any Arrow, zipfile, zlib or XML parser error, and none should fail the job.
        try:
            batches = _read_validated(partial(_read_split, file, file_format, part))
        except (MemoryError, StorageError):
            raise
        except Exception as error:
            yield make_placeholder(error)
            return
        if not batches:
            yield make_placeholder(None)
        for batch in batches:
            file_metadata = (
                pa.repeat(value, len(batch))
                for value in (part.source_file, file_format)
            )
            yield pa.record_batch(
                [*batch.columns, *file_metadata, pa.nulls(len(batch), pa.string())],
                _ARROW_SCHEMA,
            )


def _decode(
    listings: Iterator[pa.RecordBatch], expected: str | None
) -> Iterator[pa.RecordBatch]:
    buffered, row_count = [], 0
    for batch in (
        batch
        for part in _iter_splits(listings)
        for batch in _decode_split(*part, expected)
    ):
        buffered.append(batch)
        if (row_count := row_count + len(batch)) >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, row_count = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _count_quotes(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split with `quotes_before` set to its own quote count, or 0 if the file cannot be plain CSV."""
    for part, open_file in _iter_splits(listings):
        try:
            with open_file() as file:
                is_text = (
                    not file.read(4).startswith(tuple(_SIGNATURES))
                    and part.start < file.size()
                )
                quote_count = (
                    file.read_at(part.stop - part.start, part.start).count(QUOTE)
                    if is_text
                    else 0
                )
        except (FileNotFoundError, PermissionError):
            quote_count = 0
        yield pa.RecordBatch.from_pylist(
            [part._replace(quotes_before=quote_count)._asdict()]
        )


def _plan_splits(files: DataFrame, num_tasks: int) -> DataFrame:
    """Divide the files into byte-range splits and repartition them across `num_tasks` tasks."""
    start = explode(
        sequence(lit(0), greatest(col("file_size") - 1, lit(0)), lit(PART_BYTES))
    )
    bounds = {
        "stop": least(col("start") + PART_BYTES, "file_size"),
        "quotes_before": lit(0).cast("long"),
    }
    return (
        files.withColumn("start", start)
        .withColumns(bounds)
        .select(*_FileSplit._fields)
        .repartition(max(1, num_tasks))
    )


def _decode_in_splits(
    files: DataFrame, num_tasks: int, decode: Callable, scratch: Scratch
) -> DataFrame:
    """Decode large files by split, staging rows in scratch storage because one bad split rejects the whole file."""
    preceding_splits = (
        Window.partitionBy("source_file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = _plan_splits(files, num_tasks)
    quote_counts = splits.mapInArrow(_count_quotes, splits.schema)
    cumulative_counts = quote_counts.withColumn(
        "quotes_before", zeroifnull(F.sum("quotes_before").over(preceding_splits))
    )
    decoded = scratch.keep(
        cumulative_counts.repartition(num_tasks).mapInArrow(decode, DECODED_ROWS.schema)
    )
    errors_by_file = decoded.filter("problem IS NOT NULL").groupBy("delivered_file")
    rejected = errors_by_file.agg(
        F.min("file_format").alias("file_format"), F.min("problem").alias("problem")
    )
    return decoded.join(rejected, "delivered_file", "left_anti").unionByName(
        rejected, allowMissingColumns=True
    )


def decode_files(
    files: DataFrame, scratch: Scratch, expected: str | None = None
) -> DataFrame:
    """Decode every file in a materialized listing into DECODED_ROWS. An `expected` format overrides detection.

    Tasks are sized by input bytes, since decoding cost scales with file size.
    """
    is_large = col("file_size") > PART_BYTES
    decode = partial(_decode, expected=expected)
    num_small_files, small_bytes, num_large_splits = files.agg(
        count_if(~is_large),
        zeroifnull(F.sum(when(~is_large, col("file_size")))),
        F.sum(when(is_large, ceil(col("file_size") / PART_BYTES))),
    ).first()
    num_tasks = min(
        num_small_files,
        max(
            files.sparkSession.sparkContext.defaultParallelism,
            small_bytes // PART_BYTES,
        ),
    )
    decoded = _plan_splits(files.filter(~is_large), num_tasks).mapInArrow(
        decode, DECODED_ROWS.schema
    )
    if num_large_splits:
        return decoded.unionByName(
            _decode_in_splits(files.filter(is_large), num_large_splits, decode, scratch)
        )
    return decoded
