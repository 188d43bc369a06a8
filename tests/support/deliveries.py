"""Build input files for a test inbox. All records are synthetic."""

import csv
import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotwise.schemas import RAW_ROWS
from lotwise.sources.exports import EXPORT_HEADERS
from tests.support.tables import make_sheet_rows
from tests.support.workbooks import make_workbooks


def make_records(name: str, count: int = 2) -> list[dict]:
    return make_sheet_rows(
        *({"source_file": name, "jo_number": f"{name}-{i}"} for i in range(count))
    )


def values(rows: list[dict]) -> list[tuple]:
    return [tuple(map(row.get, RAW_ROWS.schema.names)) for row in rows]


def as_csv(rows: list[dict]) -> bytes:
    csv.writer(buffer := io.StringIO()).writerows([EXPORT_HEADERS, *values(rows)])
    return buffer.getvalue().encode()


def as_parquet(rows: list[dict], **options) -> bytes:
    pq.write_table(
        pa.table(list(map(list, zip(*values(rows)))), names=EXPORT_HEADERS),
        buffer := io.BytesIO(),
        **options,
    )
    return buffer.getvalue()


def as_workbook(name: str) -> bytes:
    return make_workbooks(make_records(name))[name]


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
