"""The batch records in a workbook."""

from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from lotwise.schemas import RAW_ROWS, SHEET_HEADERS
from lotwise.sources.xlsx import Workbook

_ARROW_SCHEMA = to_arrow_schema(RAW_ROWS.schema)
_ROWS_PER_BATCH = 5_000


def _parse_records(content: bytes | BinaryIO) -> Iterator[tuple]:
    """Yield the row number and 26 cell values of each data row, skipping rows where all of them are empty."""
    column_numbers = []
    for row_number, cells in Workbook(content).rows():
        if row_number == 1:
            first_column_by_header = {
                header: column for column, header in sorted(cells.items(), reverse=True)
            }
            column_numbers = [
                first_column_by_header.get(header) for header in SHEET_HEADERS.values()
            ]
        elif any(values := [cells.get(column) for column in column_numbers]):
            yield row_number, *values


def workbook_rows(
    content: bytes | BinaryIO, source_file: str
) -> Iterator[pa.RecordBatch]:
    """Stream a workbook's first worksheet as Arrow batches of RAW_ROWS, keeping values as entered.

    Row 1 holds the headers, in any order. Unknown columns are ignored and missing ones are read as null. Dates are
    formatted as 'yyyy-MM-dd HH:mm:ss', other numbers keep their stored digits, and empty and error cells are null.
    """
    for rows in batched(
        ((source_file, *record) for record in _parse_records(content)), _ROWS_PER_BATCH
    ):
        yield pa.RecordBatch.from_arrays(list(zip(*rows)), schema=_ARROW_SCHEMA)
