"""The cell texts of a workbook's first tab. This helper runs inside a task, on one file at a time."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from string import digits
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# The built-in number formats that show a date or a time (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {*range(14, 23), 45, 46, 47}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_SECONDS_PER_DAY = 86_400


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


class Workbook:
    """An opened .xlsx file. A damaged file raises while it is opened or read."""

    def __init__(self, content: bytes | BinaryIO):
        if not content:
            raise EOFError("File is empty")
        self._archive = zipfile.ZipFile(
            io.BytesIO(content) if isinstance(content, bytes) else content
        )
        book_name = self._links("")["officeDocument"]
        book = self._parse(book_name)
        links = self._links(book_name)
        namespace = book.tag.removesuffix("workbook")
        self._tags = {
            name: namespace + name for name in ("si", "row", "c", "v", "is", "r", "t")
        }
        first_tab = book.find("{*}sheets/{*}sheet")
        self._tab_name = links[
            next(value for name, value in first_tab.items() if name.endswith("}id"))
        ]
        from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in book.iterfind("{*}workbookPr")
        )
        self._epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
        strings = (
            self._elements(links["sharedStrings"], "si")
            if "sharedStrings" in links
            else ()
        )
        self._strings = [self._string(item) for item in strings]
        self._date_styles = (
            self._find_date_styles(links["styles"]) if "styles" in links else set()
        )

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Each stored row's number, with the text of its non-empty cells by column number."""
        cell_tag = self._tags["c"]
        row_number = 0
        column_number = cache(_column_number)
        for element in self._elements(self._tab_name, "row"):
            row_number = int(element.get("r", row_number + 1))
            texts, column = {}, 0
            for cell in element.findall(cell_tag):
                column = column_number(cell.get("r", "").rstrip(digits)) or column + 1
                if text := self._cell_text(cell):
                    texts[column] = text
            yield row_number, texts

    def _elements(self, part_name: str, kind: str) -> Iterator[Element]:
        """The elements of one kind in a part that may be large. Each is emptied once the next is asked for."""
        tag = self._tags[kind]
        with self._archive.open(part_name) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _cell_text(self, cell: Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return "".join(map(self._string, cell.findall(self._tags["is"])))
        stored = cell.findtext(self._tags["v"])
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self._strings[int(stored)]
        if kind == "b":
            return "TRUE" if stored == "1" else "FALSE"
        if kind == "d":
            return stored.replace("T", " ").partition(".")[0].removesuffix("Z")
        if kind == "n" and cell.get("s", "0") in self._date_styles:
            return self._date_text(stored)
        return _unescape(stored)

    def _date_text(self, serial: str) -> str:
        """A number that is no possible date keeps its digits; one odd cell doesn't make a file unreadable."""
        try:
            seconds = math.floor(float(serial) * _SECONDS_PER_DAY + 0.5)
            return (self._epoch + timedelta(seconds=seconds)).isoformat(" ")
        except (OverflowError, ValueError):
            return serial

    def _string(self, item: Element) -> str:
        """Plain text or formatted runs, without the phonetic hints."""
        text = item.findtext(self._tags["t"], "")
        for run in item.findall(self._tags["r"]):
            text += run.findtext(self._tags["t"], "")
        return _unescape(text)

    def _find_date_styles(self, part_name: str) -> set[str]:
        styles = self._parse(part_name)
        shows_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
            pattern = _FORMAT_LITERALS.sub("", custom.get("formatCode", "")).lower()
            shows_date[int(custom.get("numFmtId"))] = any(
                letter in pattern for letter in "ymdhs"
            )
        formats = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(style)
            for style, number_format in enumerate(formats)
            if shows_date.get(number_format)
        }

    def _links(self, part_name: str) -> dict[str, str]:
        """The parts in the file that a part points to, both by link id and by kind."""
        folder, name = posixpath.split(part_name)
        present, links = set(self._archive.namelist()), {}
        for link in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, link.get("Target"))
            ).lstrip("/")
            if target in present:
                links[link.get("Id")] = links[link.get("Type").rpartition("/")[2]] = (
                    target
                )
        return links

    def _parse(self, part_name: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part_name))
