"""Builders for small .xlsx test workbooks."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from string import ascii_uppercase
from typing import NamedTuple
from xml.sax.saxutils import escape

from lotwise.schemas import SHEET_HEADERS

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMNS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]

# Cell styles by index: general, date, date and time, percent, a custom date, and a custom number with a unit.
_STYLES = f"""<styleSheet xmlns="{_MAIN_NS}">
<numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy"/><numFmt numFmtId="165" formatCode='0 "days"'/></numFmts>
<cellXfs>{"".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 22, 10, 164, 165))}</cellXfs>
</styleSheet>"""
DATE, DATE_AND_TIME, PERCENT, CUSTOM_DATE, CUSTOM_NUMBER = range(1, 6)


class Cell(NamedTuple):
    """The raw XML attributes and content of a worksheet cell."""

    attributes: str
    content: str


def numeric_cell(value: str, style: int = 0) -> Cell:
    """Build a numeric cell with the given style index."""
    return Cell(f's="{style}"', f"<v>{value}</v>")


def _links(**targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )


def make_workbook(rows: dict[int, Sequence[str | Cell | None]]) -> bytes:
    """Build a workbook from rows keyed by row number.

    The rows go on the first worksheet, which is not `sheet1.xml`. Text is stored as shared strings.
    """
    shared_strings = {}

    def render_cell(cell_ref: str, value: str | Cell) -> str:
        if isinstance(value, str):
            value = Cell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        return f'<c r="{cell_ref}" {value.attributes}>{value.content}</c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(_COLUMNS, values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_sheet(sheet_rows: dict[int, Sequence]) -> str:
        body = "".join(
            render_row(*numbered_row) for numbered_row in sorted(sheet_rows.items())
        )
        return (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'
        )

    sheets = '<sheet name="Batches" sheetId="2" r:id="records"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
    parts = {
        "_rels/.rels": _links(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            notes=("worksheet", "worksheets/sheet1.xml"),
            records=("worksheet", "/xl/worksheets/sheet2.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
            styles=("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            {1: ["JO Number"], 2: ["not a record"]}
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/styles.xml": _STYLES,
    }
    string_items = "".join(
        f"<si><t>{escape(text, {'\r': '_x000D_'})}</t></si>" for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_MAIN_NS}">{string_items}</sst>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbooks(sheet_rows: Iterable[dict]) -> dict[str, bytes]:
    """Group raw sheet rows by `source_file` and build one workbook per file."""
    rows_by_file = {}
    for row in sheet_rows:
        rows = rows_by_file.setdefault(
            row["source_file"], {1: list(SHEET_HEADERS.values())}
        )
        rows[row["source_row"]] = [row.get(column) for column in SHEET_HEADERS]
    return {name: make_workbook(rows) for name, rows in rows_by_file.items()}
