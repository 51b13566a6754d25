"""Check that each rule table is configurable through job options. Issuer layouts and links are synthetic."""

import json

import pytest

from basketwatch import cli
from basketwatch.plans import ingest
from basketwatch.streaming.holdings import stream_file_cleaning
from tests.support import may, collect_sorted_tuples, make_workbook

CUSTOM_LAYOUT_FILES = {
    "AAA.csv": "Name,Price\n"
    + "\n" * 400
    + "Kürzel,Bezeichnung,Stück\nALFA,Alfa Wind,5\nSumme,,5\n",
    "BBB.xlsx": make_workbook([*[[]] * 350, ["Kürzel", "Stück"], ["BETA", 7]]),
}
CUSTOM_RULES = {
    "aliases": {
        "Kürzel": "holding_ticker",
        "Bezeichnung": "holding_name",
        "Stück": "shares",
    },
    "header_keywords": ["Kürzel", "stück"],
    "header_depth": 0,
    "junk": ["summe"],
}


def test_custom_layout_loads_with_cli_options_only(spark, tables, tmp_path, output):
    (tmp_path / "aliases.json").write_text(json.dumps(CUSTOM_RULES["aliases"]))
    options = f"--aliases {tmp_path}/aliases.json --header-keywords Kürzel stück --header-depth 0 --junk summe"
    path = tables.add_files(may(7), CUSTOM_LAYOUT_FILES)
    assert (
        cli.main(
            ["clean_holdings_files", "-i", path, "--result", output, *options.split()]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output), "holding_ticker", "shares"
    ) == [("ALFA", 5), ("BETA", 7)]


def test_stream_and_header_detection_accept_custom_rules(spark, tables):
    path = tables.add_files(may(7), CUSTOM_LAYOUT_FILES)
    assert collect_sorted_tuples(
        stream_file_cleaning(spark, path, **CUSTOM_RULES), "holding_ticker"
    ) == [("ALFA",), ("BETA",)]
    headers_df = ingest.header_row_detection(
        spark, path, header_keywords=CUSTOM_RULES["header_keywords"], header_depth=351
    )
    assert collect_sorted_tuples(headers_df, "header_row", "score") == [
        (0, 0),
        (350, 2),
    ]


def test_trials_override_current_rules_independently(spark, tables):
    path = tables.add_files(
        may(7),
        {
            **CUSTOM_LAYOUT_FILES,
            "CCC.csv": "Ticker,Shares\nSUMMER,1\nCASHEW,1\nCASHEW,2\n",
        },
    )
    trials = {"german": CUSTOM_RULES, "no junk": {"junk": []}, "nothing": {}}
    result_df = ingest.cleaning_rule_trial(
        spark, path, trials=trials, current={"junk": ["cashew"]}
    )
    assert collect_sorted_tuples(result_df.drop("path", "run_date")) == [
        ("german", "AAA", 0, 401, "read_failed", "unknown", 0, 1, 1, 0),
        ("german", "BBB", 0, 350, "read_failed", "unknown", 0, 1, 1, 0),
        ("german", "CCC", 0, 0, "unknown", "unknown", 1, 2, 1, 1),
        ("no junk", "CCC", 0, 0, "unknown", "unknown", 1, 3, 1, 0),
    ]
