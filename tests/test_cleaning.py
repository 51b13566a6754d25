"""Tests for the cleaning job on handcrafted files. All files, including the corrupt ones, are synthetic."""

import os
from pathlib import Path

from basketwatch.plans import ingest
from basketwatch.sources.tables import read_currency_codes, read_header_aliases
from basketwatch.sources.warehouse import Warehouse
from tests.by_hand.files import read_files
from tests.support import (
    ALIASES,
    InputTables,
    may_timestamp,
    may,
    read_report_rows,
    read_table_rows,
    collect_sorted_tuples,
    make_workbook,
    make_workbook_from_xml,
)

CORE_FUND_CSV = """\ufeffExample Core Fund
Fund Holdings as of,"May 06, 2026"

Ticker,Name,Market Value,Weight (%),Notional Value,Quantity
ALFA,Alfa Corp,"$9,000.00",60%,1,900
 beta ,N/A,"4,000",-,1,200
NANO,Nano Inc,10,1%,1,10
SHRT,Short Co,-10,0%,1,-5
PARN,Paren Co,10,0%,1,(5)
,No Ticker,10,0%,1,10
LONG,Extra Field,10,0%,1,10,oops
Total,,13050,100%,,1150
"""
FILES = {
    "AAA core.csv": CORE_FUND_CSV,
    "BBB.csv": "As of 01-May-2026\r\nSymbol;Company;Shares Held\r\n0700;Alfa Corp;50\r\n",
    "ccc 主题.xlsx": make_workbook([["Ticker", "Weight (%)"], ["ALFA", 2.5]]),
    "DDD.csv": "Name,Shares\nAlfa Corp,5\n",
    "EEE.xlsx": b"not a workbook",
    "download_log.csv": "Ticker,Shares\nALFA,1\n",
}


def add_raw_files(tables, run_date, files):
    tables.add("header_aliases", ALIASES.items())
    return tables.add_files(run_date, files)


def test_normalizes_file_layouts_to_one_schema(spark, tables, output):
    cleaned_df = ingest.clean_holdings_files(
        spark, add_raw_files(tables, may(7), FILES), output
    )
    assert collect_sorted_tuples(cleaned_df.drop("path", "run_date")) == [
        (1, "AAA", "ALFA", "Alfa Corp", 900, 9000, 60),
        (1, "BBB", "0700", "Alfa Corp", 50, None, None),
        (1, "ccc 主题", "ALFA", None, None, None, 2.5),
        (2, "AAA", " beta ", None, 200, 4000, 0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/unusable_files"),
        "etf_ticker",
        "problem",
        "detail",
    ) == [
        ("DDD", "no_ticker_column", None),
        ("EEE", "read_failed", "broken_workbook"),
    ]


def test_default_aliases_and_currency_codes_match_sample_tables(spark, sample, tables):
    assert read_header_aliases(spark, tables.path) == read_header_aliases(spark, sample)
    assert collect_sorted_tuples(
        read_currency_codes(spark, tables.path)
    ) == collect_sorted_tuples(read_currency_codes(spark, sample))


def test_freshness_report_lists_problems_first(spark, tables, output):
    ingest.freshness_report(spark, add_raw_files(tables, may(7), FILES), output)
    rows = read_report_rows(output, "freshness/run_date=2026-05-07")
    assert [list(row.values())[1:] for row in rows] == [
        ["ccc 主题", "", "2026-05-06", "unknown", "1"],
        ["DDD", "", "", "no_ticker_column", "0"],
        ["EEE", "", "", "read_failed", "0"],
        ["BBB", "2026-05-01", "2026-05-06", "stale", "1"],
        ["AAA", "2026-05-06", "2026-05-06", "fresh", "2"],
    ]


def test_rejected_records_are_quarantined(spark, tables, output):
    ingest.rejected_rows_audit(spark, add_raw_files(tables, may(7), FILES), output)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/rejected_records"),
        "row_no",
        "reason",
        "ticker_cell",
    ) == [
        (3, "junk_ticker", "NANO"),
        (4, "non_positive_shares", "SHRT"),
        (5, "unreadable_shares", "PARN"),
        (6, "null_ticker", ""),
        (7, "junk_ticker", "Total"),
    ]


def test_rerun_overwrites_only_redelivered_funds(spark, tables, tmp_path, output):
    initial_files = dict.fromkeys(
        ["AAA.csv", "BBB.csv", "CCC.csv"], "Ticker,Shares\nOLD,1\nOLDER,2\n"
    )
    rerun_files = {
        "AAA.csv": "Ticker,Shares\nNEW,1\n",
        "BBB.csv": "Ticker,Shares\nTotal,0\n",
    }
    ingest.clean_holdings_files(
        spark, add_raw_files(tables, may(7), initial_files), output
    )
    cleaned_df = ingest.clean_holdings_files(
        spark,
        add_raw_files(InputTables(tmp_path / "again"), may(7), rerun_files),
        output,
    )
    assert collect_sorted_tuples(cleaned_df, "etf_ticker", "holding_ticker") == [
        ("AAA", "NEW"),
        ("CCC", "OLD"),
        ("CCC", "OLDER"),
    ]
    assert Warehouse(spark, output).deliveries.read().count() == 3


def test_inventory_lists_files_recursively_including_hidden_paths(spark, tmp_path):
    files = {
        "2026-05-07/a/b/AAA 100%+主题.CSV": "abc",
        "2026-05-08/BBB empty.bin": "",
        "2026-05-08/_DDD_ [x].csv": "abcd",
        "2026-05-08/_staging/EEE.csv": "a",
        "2026-05-08/.old/.FFF.csv": "abcde",
        "loose.xls": "ab",
        "2026-05-08/CCC.pdf": "a",
    }
    for name, content in files.items():
        path = Path(tmp_path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
        os.utime(path, (0, may_timestamp(9).timestamp()))
    assert collect_sorted_tuples(
        ingest.raw_file_inventory(spark, "", downloads=str(tmp_path)).drop("path")
    ) == [
        (may(7), "csv", 3, "AAA"),
        (may(8), "bin", 0, "BBB"),
        (may(8), "csv", 1, "EEE"),
        (may(8), "csv", 4, "DDD"),
        (may(8), "csv", 5, "FFF"),
        (may(9), "xls", 2, "loose"),
    ]


def test_folder_input_matches_table_input(spark, tables, tmp_path):
    path = add_raw_files(tables, may(7), {**FILES, "FFF.csv": ""})
    for row in read_table_rows(path, "raw_files"):
        Path(tmp_path, row["path"]).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, row["path"]).write_bytes(row["content"])
    folder_report_df = ingest.freshness_report(
        spark, path, downloads=str(tmp_path / "downloads")
    )
    assert collect_sorted_tuples(
        folder_report_df.drop("path")
    ) == collect_sorted_tuples(ingest.freshness_report(spark, path).drop("path"))


def test_detects_header_up_to_line_301_and_date_on_any_line(spark, tables):
    body = "Ticker,Shares\n" + "ALFA,1\n" * 5000 + "as of 2026-05-06"
    path = tables.add_files(
        may(7), {"AAA.csv": "\n" * 300 + body, "BBB.csv": "\n" * 301 + body}
    )
    assert collect_sorted_tuples(
        ingest.header_row_detection(spark, path), "header_row", "score"
    ) == [(0, 0), (300, 2)]
    assert (
        collect_sorted_tuples(ingest.file_as_of_dates(spark, path), "file_date")
        == [(may(6),)] * 2
    )


def test_long_cells_and_wide_records_are_not_truncated(spark, tables):
    long_cell, width = 'a,"b"\n' * 100_000, 20_000
    quoted_cell = '"' + long_cell.replace('"', '""') + '"'
    content = "Ticker,Name" + "," * width + f"\nALFA,{quoted_cell}" + ',"x"' * width
    rows = collect_sorted_tuples(
        ingest.delimited_file_rows(
            spark, tables.add_files(may(7), {"AAA.csv": content})
        ),
        "row_no",
        "cells",
    )
    assert rows[1] == (1, ["ALFA", long_cell] + ["x"] * width)


def test_parses_workbook_cell_formats_and_reports_unreadable_workbooks(
    spark, tables, output
):
    shared_strings_xml = (
        "<si><t>Ticker</t></si><si><r><t>Na</t></r><r><t>me</t></r><rPh><t>reading aid</t></rPh></si>"
        '<si><t xml:space="preserve"> 甲_x000D_\n乙 </t></si>'
    )
    styles_xml = (
        '<numFmts><numFmt numFmtId="164" formatCode="d\\-mmm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    rows_xml = (
        '<row r="3"><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="D3" t="str"><v>X</v></c><c r="E3" s="1"/></row>'
        '<row><c r="B4" t="s"><v>2</v></c><c><v>1.50</v></c><c r="AA4"><v>9</v></c></row>'
        '<row r="5"><c r="A5" s="1"/></row>'
        '<row r="9"><c s="1"><v>46148.5</v></c><c s="2"><v>46148</v></c><c s="3"><v>46148</v></c></row>'
    )
    files = {
        "AAA.xlsx": make_workbook_from_xml(rows_xml, shared_strings_xml, styles_xml),
        "BBB.xlsx": make_workbook_from_xml(
            '<row><c s="1"><v>1</v></c></row>',
            "",
            styles_xml,
            '<workbookPr date1904="1"/>',
        ),
        "CCC.xlsx": make_workbook_from_xml('<row><c t="s"><v>7</v></c></row>'),
        "DDD.xls": b"old format",
    }
    assert collect_sorted_tuples(
        ingest.workbook_rows(spark, tables.add_files(may(7), files), output),
        "row_no",
        "cells",
    ) == [
        (0, ["1904-01-02"]),
        (0, ["Ticker", "Name", "", "X"]),
        (1, ["", " 甲\r\n乙 ", "1.50", ""]),
        (2, ["2026-05-06", "2026-05-06", "46148", ""]),
    ]
    unreadable_df = spark.read.parquet(f"{output}/unreadable_workbooks")
    assert collect_sorted_tuples(unreadable_df, "read_error") == [
        ("broken_workbook",),
        ("old_workbook_format",),
    ]


def test_suggests_held_out_aliases_but_not_unrelated_columns(spark, sample, tables):
    held_out_headers = {
        "Symbol",
        "Description",
        "Nominal",
        "Quantity",
        "MarketValue",
        "% of Net Assets",
    }
    aliases = read_table_rows(sample, "header_aliases")
    tables.add(
        "header_aliases",
        [alias for alias in aliases if alias["header"] not in held_out_headers],
    )
    suggestions_df = ingest.header_alias_suggestions(
        spark, tables.add("raw_files", read_table_rows(sample, "raw_files"))
    )
    suggested_fields = dict(
        collect_sorted_tuples(suggestions_df, "header", "suggested_field")
    )
    expected = {
        alias["header"]: alias["field"]
        for alias in aliases
        if alias["header"] in held_out_headers
    }
    expected |= dict.fromkeys(["Sector", "Currency", "Fund Ticker", "Price"])
    assert {header: suggested_fields[header] for header in expected} == expected


def test_identifiers_are_linked_by_name_and_price(spark, tables):
    header = "Ticker,Name,Shares,Market Value\n"
    files = {
        "AAA.csv": header
        + "ALFA,Alfa Corp,10,100\nALFA.B,Alfa Corp,10,101\nBETA,Beta Ltd,1,7\n",
        "BBB.csv": header + ' alfa ,Alfa Corp,1,10\nZ001,"ALFA, INC.",3,30.01\n',
        "CCC.csv": "Ticker,Name\nZ002,beta\nZ003,Alfa Corp\nZ004,\n",
    }
    identities_df = ingest.security_identity_resolution(
        spark, add_raw_files(tables, may(7), files)
    )
    assert collect_sorted_tuples(
        identities_df, "identifier", "security_id", "evidence"
    ) == [
        ("ALFA", "ALFA", "name_and_price"),
        ("ALFA.B", "ALFA.B", "unlinked"),
        ("BETA", "BETA", "name_only"),
        ("Z001", "ALFA", "name_and_price"),
        ("Z002", "BETA", "name_only"),
        ("Z003", "Z003", "unlinked"),
        ("Z004", "Z004", "unlinked"),
    ]


def test_identity_resolution_matches_files_with_two_identifier_columns(
    spark, data_root
):
    """Cleaning uses only the leftmost identifier column, so a second one serves as held-out ground truth."""
    large_sample = str(data_root / "sf0.1")
    security_ids = dict(
        collect_sorted_tuples(
            ingest.security_identity_resolution(spark, large_sample),
            "identifier",
            "security_id",
        )
    )
    # Column order varies by layout, so store each pair as an unordered set.
    ground_truth_pairs = {
        frozenset(
            cell.strip().upper()
            for cell, field in zip(cells, file.fields)
            if field == "holding_ticker"
        )
        for file in read_files(large_sample)
        if file.fields.count("holding_ticker") == 2
        for cells in file.table[1:]
    }
    pairs = [
        sorted(pair)
        for pair in ground_truth_pairs
        if len(pair) == 2 and pair <= security_ids.keys()
    ]
    assert len(pairs) > 100
    assert sum(
        security_ids[first] == security_ids[second] for first, second in pairs
    ) >= 0.99 * len(pairs)
    assert len({security_ids[first] for first, _ in pairs}) >= 0.99 * len(pairs)


def test_results_are_independent_of_alias_table_size(spark, tables):
    path = add_raw_files(
        tables, may(7), {**FILES, "GGG.csv": "Ticker,Share Count,Shares\nALFA,1,2\n"}
    )
    jobs = (
        ingest.clean_holdings_files,
        ingest.header_column_mapping,
        ingest.header_alias_suggestions,
    )
    baseline_results = [collect_sorted_tuples(job(spark, path)) for job in jobs]
    tables.add("header_aliases", [(f"{i:030}", "shares") for i in range(12_000)])
    assert (
        all(baseline_results)
        and [collect_sorted_tuples(job(spark, path)) for job in jobs]
        == baseline_results
    )
