"""Read the first sheet of an ``.xlsx`` workbook as a grid of strings.

Spark cannot open zip archives, so this step runs in Python on batches of workbooks.
Header detection, date extraction and cleaning use the same Spark expressions as text files.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from datetime import date, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# IDs of the built-in Office Open XML date formats.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384


def read_first_sheet(content: Column | str) -> Column:
    """Return the rows of the first sheet without trailing empty cells; null if the workbook is corrupt."""

    @F.arrow_udf("array<array<string>>")
    def read_first_sheets(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_try_read_sheet(blob.as_py()) for blob in contents],
            pa.list_(pa.list_(pa.string())),
        )

    return read_first_sheets(content)


def _try_read_sheet(content: bytes) -> list[list[str]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _Workbook(archive).grid()
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives raise many exception types, and one bad file must not fail the batch.
        return None


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        self.ns = workbook.tag.removesuffix("workbook")
        self.parts = {}
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part_path = posixpath.normpath(
                posixpath.join("xl", rel.get("Target"))
            ).lstrip("/")
            if part_path in archive.namelist():
                self.parts[rel.get("Id")] = self.parts[
                    posixpath.basename(rel.get("Type"))
                ] = part_path
        sheet = workbook.find("{*}sheets/{*}sheet")
        self.sheet_id = next(
            value for key, value in sheet.items() if key.endswith("}id")
        )
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self.strings = [self._rich_text(item) for item in self._part("sharedStrings")]
        self.date_styles = _find_date_styles(self._part("styles"))

    def grid(self) -> list[list[str]]:
        rows: list[list[str]] = []
        with self.archive.open(self.parts[self.sheet_id]) as sheet:
            row_tag = f"{self.ns}row"
            for _, element in ElementTree.iterparse(sheet):
                if element.tag == row_tag:
                    _set_with_padding(
                        rows,
                        int(element.get("r", len(rows) + 1)),
                        self._cells(element),
                        [],
                        _MAX_ROWS,
                    )
                    element.clear()
        return rows

    def _cells(self, row: ElementTree.Element) -> list[str]:
        cells: list[str] = []
        column_number = 0
        for cell in row:
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            if text := self._cell_text(cell):
                _set_with_padding(cells, column_number, text, "", _MAX_COLUMNS)
        return cells

    def _cell_text(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.ns}v", "")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(f"{self.ns}is")))
        if raw_value and cell_type == "s":
            return self.strings[int(raw_value)]
        if raw_value and cell_type == "n" and int(cell.get("s", 0)) in self.date_styles:
            return _serial_date_to_iso(raw_value, self.from_1904)
        return raw_value.partition("T")[0] if cell_type == "d" else raw_value

    def _rich_text(self, item: ElementTree.Element) -> str:
        text = "".join(
            run.findtext(f"{self.ns}t", "")
            for run in (item, *item.findall(f"{self.ns}r"))
        )
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _part(self, part_type: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            self.archive.read(self.parts[part_type])
            if part_type in self.parts
            else "<absent/>"
        )


def _set_with_padding(
    items: list, position: int, item: object, fill_value: object, max_position: int
) -> None:
    """Set ``item`` at the 1-based ``position``, padding any gap before it with ``fill_value``."""
    if not 0 < position <= max_position:
        raise ValueError(f"position {position} lies outside a sheet")
    items.extend([fill_value] * (position - len(items)))
    items[position - 1] = item


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    date_format_ids = _DATE_FORMAT_IDS | {
        int(custom_format.get("numFmtId"))
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]|mmm",
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower(),
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _serial_date_to_iso(serial: str, from_1904: bool) -> str:
    days = float(serial)
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30 if days >= 60 else 31)
    try:
        return (epoch + timedelta(days=days)).isoformat()
    except OverflowError:
        return serial
