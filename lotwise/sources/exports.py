"""Lossless reading and writing of CSV and Parquet exports of the batch sheet.

An export contains the lineage columns and the 26 sheet columns, in any order, named by sheet header or by column name.
Files are read in splits (byte ranges), so that multiple tasks can process a large file in parallel.
"""

from collections.abc import Iterator, Sequence
from gzip import GzipFile
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lotwise.schemas import LINEAGE, RAW_ROWS, SHEET_HEADERS

EXPORT_HEADERS = tuple(SHEET_HEADERS.get(name, name) for name in RAW_ROWS.schema.names)
QUOTE = b'"'

_ARROW_SCHEMA = to_arrow_schema(RAW_ROWS.schema)
_ROWS_PER_BATCH = 10_000
# Several times the maximum size of a spreadsheet row with the sheet's columns. Only an unmatched quote can exceed it.
_MAX_RECORD_BYTES = 16 << 20
_DECOMPRESS_CHUNK_BYTES = 8 << 20
# In large files, Arrow misses quotes and commas right after a NUL, so substitute a byte that never occurs in UTF-8.
_NUL, _NUL_STAND_IN = b"\0", b"\xff"
# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than the cluster has cores. Otherwise, skip the shuffle."""
    min_partitions = max(df.sparkSession.sparkContext.defaultParallelism, 2)
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions, *LINEAGE)
    )


def write_exports(
    sheet_df: DataFrame, output_dir: str, rows_per_file: int = 500_000
) -> None:
    """Write sheet rows and their lineage as CSV with the original sheet headers, in at least one file per core."""
    export_df = _ensure_min_partitions(sheet_df.select(*RAW_ROWS.schema.names)).toDF(
        *EXPORT_HEADERS
    )
    export_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(output_dir)


def _resolve_columns(file_columns: Sequence[str]) -> list[str]:
    """Return the export's column name for each RAW_ROWS column, in schema order."""
    resolved = [
        name if name in file_columns else header
        for name, header in zip(_ARROW_SCHEMA.names, EXPORT_HEADERS)
    ]
    if invalid := [name for name in resolved if file_columns.count(name) != 1]:
        raise ValueError(
            f"{len(invalid)} columns are missing or repeated, such as {invalid[0]}"
        )
    return resolved


def _to_raw_batch(columns: Sequence[pa.Array]) -> pa.RecordBatch:
    batch = pa.record_batch(
        [column.cast(dtype) for column, dtype in zip(columns, _ARROW_SCHEMA.types)],
        _ARROW_SCHEMA,
    )
    batch.validate(full=True)
    if any(batch[name].null_count for name in LINEAGE):
        raise ValueError(f"a row lacks its {' or '.join(LINEAGE)}")
    return batch


def _read_to_record_end(file: BinaryIO, quotes_before: int) -> bytes:
    """Read up to and including the next unquoted line feed, i.e. one preceded by an even number of quotes."""
    buffer = bytearray()
    while line := file.readline(_MAX_RECORD_BYTES):
        buffer += line
        if len(buffer) >= _MAX_RECORD_BYTES:
            raise ValueError("a record does not end")
        if (quotes_before := quotes_before + line.count(QUOTE)) % 2 == 0:
            break
    return bytes(buffer)


def _parse(content: bytes, columns: Sequence[str] = ()) -> pa.Table:
    """Parse CSV content, reading `columns` as binary and empty fields as null."""
    return csv.read_csv(
        pa.BufferReader(content),
        csv.ReadOptions(use_threads=False, block_size=len(content) + 1),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            include_columns=columns,
            column_types=dict.fromkeys(columns, pa.binary()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )


def _read_header(file: BinaryIO) -> tuple[bytes, list[str]]:
    """Return the CSV header record and the file's column name for each RAW_ROWS column."""
    header = _read_to_record_end(file, 0).rstrip(b"\r\n") + b"\n"
    return header, _resolve_columns(_parse(header).column_names)


def _parse_records(content: bytes, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Parse a CSV header followed by complete records into RAW_ROWS batches."""
    if content.count(QUOTE) % 2:
        raise ValueError("a quoted cell does not end")
    if (has_nuls := _NUL in content) and _NUL_STAND_IN in content:
        raise ValueError("the text is not UTF-8")
    for batch in _parse(content.replace(_NUL, _NUL_STAND_IN), columns).to_batches(
        _ROWS_PER_BATCH
    ):
        restored = (
            pc.replace_substring(column, _NUL_STAND_IN, _NUL)
            for column in batch.columns
        )
        source_files, *other_columns = restored if has_nuls else batch.columns
        yield _to_raw_batch([source_files.fill_null(b""), *other_columns])


def csv_rows(
    file: BinaryIO, part: range, quotes_before: int
) -> Iterator[pa.RecordBatch]:
    """Yield RAW_ROWS batches for the CSV records that follow a line break within the byte range `part`.

    `quotes_before` is the number of quote characters preceding the range. Empty fields are read as null.
    Raises on invalid UTF-8, an unmatched quote, or a record with the wrong number of fields.
    """
    file.seek(0)
    header, columns = _read_header(file)
    file.seek(part.start)
    content = file.read(len(part))
    content += _read_to_record_end(file, quotes_before + content.count(QUOTE))
    content = (
        header + content[len(_read_to_record_end(BytesIO(content), quotes_before)) :]
    )
    yield from _parse_records(content, columns)


def gzipped_csv_rows(
    file: BinaryIO, chunk_size: int = _DECOMPRESS_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield RAW_ROWS batches for an entire gzipped CSV export.

    Gzip is not splittable, so the file is decompressed sequentially, `chunk_size` bytes at a time.
    Raises the same errors as `csv_rows`, and also at the end of the file if it is truncated or fails its checksum.
    """
    file.seek(0)
    with GzipFile(fileobj=file, mode="rb") as stream:
        header, columns = _read_header(stream)
        while chunk := stream.read(chunk_size):
            yield from _parse_records(
                header + chunk + _read_to_record_end(stream, chunk.count(QUOTE)),
                columns,
            )


def parquet_rows(
    file: BinaryIO, part: range, file_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield RAW_ROWS batches for the Parquet row groups assigned to `part`, verifying page checksums if present."""
    parquet_file = pq.ParquetFile(file, page_checksum_verification=True)
    columns = _resolve_columns(parquet_file.schema_arrow.names)
    num_row_groups = parquet_file.num_row_groups
    if row_groups := [
        index
        for index in range(num_row_groups)
        if index * file_size // num_row_groups in part
    ]:
        for batch in parquet_file.iter_batches(
            _ROWS_PER_BATCH, row_groups, use_threads=False
        ):
            yield _to_raw_batch(batch.select(columns).columns)
