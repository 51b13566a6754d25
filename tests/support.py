"""Test helpers for building input tables and files and for reading job output."""

import csv
import io
import json
import string
import zipfile
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from basketwatch.schemas import INPUT_TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
}

ALIASES = {
    "Ticker": "holding_ticker",
    "Symbol": "holding_ticker",
    "Identifier": "holding_ticker",
    "Name": "holding_name",
    "Company": "holding_name",
    "Shares": "shares",
    "Shares Held": "shares",
    "Quantity": "shares",
    "Market Value": "market_value",
    "Notional Value": "market_value",
    "Weight (%)": "weight_percent",
}


class Stop(Exception):
    """Raised to simulate the process being killed."""


def may(day):
    """Return the given day in May 2026. May 1 is a Friday."""
    return date(2026, 5, day)


def may_timestamp(day, hour=12, minute=0):
    return datetime(2026, 5, day, hour, minute, tzinfo=UTC)


class InputTables:
    """A directory of input tables. Each ``add`` writes a new Parquet file, which a stream picks up as new input."""

    def __init__(self, base_dir):
        self.path = str(base_dir)

    def add(self, table_name, rows):
        """Append rows given as dicts or as tuples in schema order. Omitted trailing columns are null."""
        schema = pa.schema(
            [
                (column, ARROW_TYPES[data_type])
                for column, data_type in map(
                    str.split, INPUT_TABLE_SCHEMAS[table_name].split(",")
                )
            ]
        )
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet",
        )
        return self.path

    def add_holdings(self, rows):
        """Append ``(run_date, fund, ticker, shares[, market_value[, weight]])`` rows, using the ticker as the name."""
        return self.add(
            "fund_holdings",
            [
                (
                    run_date,
                    fund,
                    row_no,
                    ticker,
                    ticker,
                    *[*measures, None, None][:3],
                    f"{fund}.csv",
                    may_timestamp(1),
                )
                for row_no, (run_date, fund, ticker, *measures) in enumerate(rows, 1)
            ],
        )

    def add_files(self, run_date, files):
        """Append downloaded files, given as ``{name: text or bytes}``, to the ``raw_files`` table."""
        encoded = {
            name: content.encode() if isinstance(content, str) else content
            for name, content in files.items()
        }
        return self.add(
            "raw_files",
            [
                (f"downloads/{run_date}/{name}", run_date, data, may_timestamp(1))
                for name, data in encoded.items()
            ],
        )


def write_files(base_dir, files):
    """Write files given as ``{name: text or bytes}`` under ``base_dir`` and return the directory path."""
    for name, content in files.items():
        path = Path(base_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(base_dir)


def corrupt_checksum(path):
    """Write an invalid ``.crc`` sidecar file so that Hadoop can list the file but fails to read it."""
    Path(path).with_name(f".{Path(path).name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def read_table_rows(tables_dir, table_name):
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_report_rows(output_dir, report_name):
    """Read the rows of a CSV report in file order."""
    rows = []
    for part_path in sorted(
        Path(output_dir, "reports", report_name).glob("part-*.csv")
    ):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def make_quote_payload(*bars):
    """Build a JSON quote payload from ``(ticker, price)`` bars."""
    return json.dumps(
        {
            "results": [
                {"T": ticker, "c": price, "v": 100, "t": 1} for ticker, price in bars
            ]
        }
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def make_workbook_from_xml(rows_xml, strings_xml="", styles_xml="", properties_xml=""):
    """Build an ``.xlsx`` file with the given rows in its first sheet, which is stored as ``sheet2.xml``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    targets = [
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("worksheet", "worksheets/sheet1.xml"),
        ("sharedStrings", "sharedStrings.xml"),
        ("styles", "styles.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="r{i}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    sheets_xml = (
        '<sheet name="Z" sheetId="2" r:id="r0"/><sheet name="A" sheetId="1" r:id="r1"/>'
    )
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles_xml}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(rows):
    """Build an ``.xlsx`` file from rows of strings and numbers, omitting cells whose value is None."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no, row):
        cells = (
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip(string.ascii_uppercase, row)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return make_workbook_from_xml(
        "".join(render_row(row_no, row) for row_no, row in enumerate(rows, 1) if row)
    )
