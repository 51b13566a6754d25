"""Reference implementation that parses downloaded files one at a time with the standard library."""

import calendar
import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from xml.dom import minidom

from basketwatch import rules
from basketwatch.rules import CleaningRules
from tests.support import read_table_rows

DATE_PATTERN = re.compile(
    r"(?P<d1>\d\d?)-(?P<m1>[a-z]{3})-(?P<y1>\d{2,4})|(?P<m2>[a-z]{3,9})\s+(?P<d2>\d\d?),?\s+(?P<y2>\d{2,4})"
    r"|(?P<y3>\d{4})-(?P<m3>\d\d)-(?P<d3>\d\d)|(?P<m4>\d\d?)/(?P<d4>\d\d?)/(?P<y4>\d{2,4})"
)
MONTHS = {
    name.lower(): number
    for names in (calendar.month_name, calendar.month_abbr)
    for number, name in enumerate(names)
}


class ParsedFile:
    """The expected metadata, valid rows and rejected rows for one downloaded file."""

    def __init__(self, row, aliases, cleaning_rules=CleaningRules()):
        self.path = row["path"]
        self.run_date = row["run_date"]
        self._rules = cleaning_rules
        file_name = self.path.rpartition("/")[2]
        self.ext = file_name.rpartition(".")[2].lower()
        self.fund = next(
            iter(re.findall("[A-Z]{2,6}", file_name)), file_name.partition(".")[0]
        )
        if self.ext in ("csv", "bin"):
            self._read_text(row["content"])
        else:
            self._read_sheet(
                _read_first_sheet(row["content"]) if self.ext == "xlsx" else {}
            )
        self.table = [
            cells + [""] * (len(self.table[0]) - len(cells)) for cells in self.table
        ]
        self.headers = [
            re.sub("[\r\n]", "", cell.strip())
            for cells in self.table[:1]
            for cell in cells
        ]
        self.fields = [
            (aliases | cleaning_rules.aliases).get(header) for header in self.headers
        ]
        self.problem = None if "holding_ticker" in self.fields else "no_ticker_column"
        if len(self.table) < 2:
            self.problem = "read_failed"
        self.kept, self.rejected = [], []
        for row_no, cells in enumerate([] if self.problem else self.table[1:], 1):
            self._clean(row_no, dict(reversed(list(zip(self.fields, cells)))))

    def _read_text(self, content):
        lines = io.StringIO(
            content.decode("utf-8-sig", "ignore"), newline=""
        ).readlines()
        scan_depth = self._rules.header_depth or len(lines)
        self._scan_lines(
            lines[: scan_depth + 1], [line.rstrip("\r\n") for line in lines]
        )
        self.table, table_lines = [], lines[self.header_row :]
        if (
            content.decode("utf-8", "ignore").encode() != content
            or not table_lines
            or not table_lines[0].strip("\r\n")
        ):
            return
        reader = csv.reader(
            table_lines, delimiter=max(",\t;|", key=table_lines[0].count), strict=True
        )
        while True:
            try:
                cells = next(reader)
            except csv.Error:
                if not self.table:
                    return
            except StopIteration:
                return
            else:
                if cells and len(cells) <= len((self.table or [cells])[0]):
                    self.table.append(cells)

    def _read_sheet(self, rows):
        def get_cells(row_index, width=None):
            cells_by_column = rows.get(row_index, {})
            return [
                cells_by_column.get(col_index, "")
                for col_index in range(width or max(cells_by_column, default=-1) + 1)
            ]

        scan_depth = self._rules.header_depth or max(rows, default=0) + 1
        self._scan_lines(
            [" ".join(get_cells(n)) for n in range(scan_depth)],
            [" ".join(filter(None, get_cells(n))) for n in range(200)],
        )
        width = len(get_cells(self.header_row))
        self.table = [
            get_cells(row_index, width)
            for row_index in sorted(rows)
            if width and row_index >= self.header_row
        ]

    def _scan_lines(self, header_lines, date_lines):
        scores = [
            sum(
                bool(re.search(rf"\b{keyword}\b", line.lower()))
                for keyword in self._rules.header_keywords
            )
            for line in header_lines
        ]
        self.score = max(scores, default=0)
        self.header_row = scores.index(self.score) if self.score > 1 else 0
        self.file_date = next(filter(None, map(announced_date, date_lines)), None)

    def _clean(self, row_no, record):
        ticker, name, shares = (
            record.get(field) for field in ("holding_ticker", "holding_name", "shares")
        )
        rejection_checks = {
            "null_ticker": ticker in rules.NULL_TOKENS,
            "junk_ticker": any(
                fragment in ticker.lower() for fragment in self._rules.junk
            ),
            "unreadable_shares": shares is not None and _parse_number(shares) is None,
            "non_positive_shares": shares is not None
            and (_parse_number(shares) or 0) <= 0,
        }
        if any(rejection_checks.values()):
            self.rejected.append(
                (
                    self.path,
                    row_no,
                    max(rejection_checks, key=rejection_checks.get),
                    ticker,
                    shares,
                )
            )
            return
        numeric_values = [
            (_parse_number(record[field]) or 0.0) if field in record else None
            for field in ("shares", "market_value", "weight_percent")
        ]
        self.kept.append(
            (
                self.path,
                row_no,
                self.run_date,
                self.fund,
                ticker,
                None if name in rules.NULL_TOKENS else name,
                *numeric_values,
            )
        )


@cache
def read_files(tables):
    return parse_raw_files(tables, CleaningRules(header_depth=300))


def parse_raw_files(tables, cleaning_rules):
    aliases = {
        row["header"]: row["field"] for row in read_table_rows(tables, "header_aliases")
    }
    rows = sorted(
        read_table_rows(tables, "raw_files"),
        key=lambda row: (row["run_date"], row["path"]),
    )
    eligible_rows = [
        row
        for row in rows
        if re.fullmatch(r"(?is)(?!.*download_log).*\.(csv|bin|xlsx?)", row["path"])
    ]
    return [ParsedFile(row, aliases, cleaning_rules) for row in eligible_rows]


def select_files_per_fund_and_date(tables):
    """Return the last valid file by path for each run date and fund, in ascending run date order."""
    return {
        (file.run_date, file.fund): file
        for file in read_files(tables)
        if not file.problem
    }


def announced_date(line):
    line = line.lower()
    match = DATE_PATTERN.search(line)
    if (
        not match
        or "maturity" in line
        or not any(keyword in line for keyword in rules.DATE_KEYWORDS)
    ):
        return None
    parts = {name[0]: text for name, text in match.groupdict().items() if text}
    month = (
        int(parts["m"])
        if parts["m"].isdigit()
        else {**MONTHS, "sept": 9}.get(parts["m"], 0)
    )
    day = int(parts["d"])
    year = {2: 2000 + int(parts["y"]), 3: 0, 4: int(parts["y"])}[len(parts["y"])]
    if match["m4"] and month > 12:
        month, day = day, month
    try:
        return date(year, month, day)
    except ValueError:
        return None


def _parse_number(cell):
    stripped = re.sub("[,$%]", "", cell).strip()
    try:
        return float(stripped) if set(stripped) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def _read_first_sheet(content):
    """Return the first sheet's non-empty cells as ``{row: {column: text}}``, with zero-based indices."""

    def find_elements(part, tag):
        name = f"xl/{part.removeprefix('/xl/')}"
        return (
            minidom.parseString(archive.read(name)).getElementsByTagName(tag)
            if name in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    rows = defaultdict(dict)
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = {
            rel.getAttribute("Id"): rel.getAttribute("Target")
            for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
        }
        cells = find_elements(
            relationships[
                find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
            ],
            "c",
        )
    except (zipfile.BadZipFile, IndexError):
        return rows
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId") for style in find_elements("styles.xml", "xf")
    ]
    for cell in cells:
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "t") + get_text(cell, "v")
        )
        if (
            value
            and cell.getAttribute("s")
            and format_ids[int(cell.getAttribute("s"))] == "14"
        ):
            value = str(date(1899, 12, 30) + timedelta(days=float(value)))
        if value:
            address = cell.getAttribute("r")
            rows[int(address[1:]) - 1][ord(address[0]) - ord("A")] = value
    return rows
