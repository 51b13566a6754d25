"""Tests for multi-day backfills: each report uses a single plan, and each date partition gets exactly its own rows."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from basketwatch.sources.reports import BYTE_ORDER_MARK_SETTING
from basketwatch.sources.tables import read_table
from basketwatch.sources.warehouse import Warehouse
from tests.support import (
    InputTables,
    may_timestamp,
    may,
    make_quote_payload,
    read_report_rows,
    settings,
)

DAYS = [may(day) for day in (4, 5, 6, 7, 8, 11, 12, 14, 15, 18, 19, 20)]
NO_CHANGE_DAY = may(12)
FIRST_DELIVERY_DATES = {"AAA": may(4), "BBB": may(4), "CCC": may(8), "DDD": may(18)}
TICKERS = ("ALFA", "BETA", "GAMA", "VZ")


def get_price(day, ticker):
    return day.day + TICKERS.index(ticker)


def build_holdings_by_day():
    """Generate daily share counts per fund and ticker. ``NO_CHANGE_DAY`` repeats the previous day's holdings."""
    rng, holdings = random.Random(1), {}
    for previous_day, day in pairwise([None, *DAYS]):
        funds = [
            fund
            for fund, first_delivery in FIRST_DELIVERY_DATES.items()
            if first_delivery <= day
        ]
        sampled_shares = {
            (fund, ticker): rng.randint(1, 5)
            for fund in funds
            for ticker in rng.sample(TICKERS, 3)
        }
        holdings[day] = (
            holdings[previous_day] if day == NO_CHANGE_DAY else Counter(sampled_shares)
        )
    return holdings


HOLDINGS_BY_DAY = build_holdings_by_day()


def sum_shares_by_ticker(day):
    return {
        ticker: sum(HOLDINGS_BY_DAY[day][fund, ticker] for fund in FIRST_DELIVERY_DATES)
        for ticker in TICKERS
    }


def make_fund_csv(day, fund):
    rows = (
        f"{ticker},{ticker} Uranium,{shares},1\n"
        for (row_fund, ticker), shares in HOLDINGS_BY_DAY[day].items()
        if row_fund == fund
    )
    return f"As of {day}\nTicker,Name,Shares,Market Value\n{''.join(rows)}"


@pytest.fixture(scope="module")
def twelve_days(tmp_path_factory):
    tables = InputTables(tmp_path_factory.mktemp("twelve_days"))
    for day in DAYS:
        payload = make_quote_payload(
            *((ticker, get_price(day, ticker)) for ticker in TICKERS)
        )
        tables.add(
            "quote_payloads", [(day.day, day, 200, payload, may_timestamp(day.day))]
        )
        tables.add_files(
            day,
            {
                f"{fund}.csv": make_fund_csv(day, fund)
                for fund, _ in HOLDINGS_BY_DAY[day]
            },
        )
    return tables.add(
        "manifest_lines",
        enumerate(f"https://a.example/{fund} {fund}" for fund in FIRST_DELIVERY_DATES),
    )


def read_report_columns(output_dir, report_name, *columns):
    """Assert that a report exists and return the given columns, parsing numeric values as floats."""
    assert any(Path(output_dir, "reports", report_name).glob("part-*.csv"))
    rows = read_report_rows(output_dir, report_name)
    return [
        tuple(
            row[column] if row[column].isalpha() else float(row[column])
            for column in columns
        )
        for row in rows
    ]


def test_date_partitions_stay_sorted_across_files_and_empty_overwrite_leaves_only_header(
    spark, output
):
    warehouse = Warehouse(spark, output)
    days = [may(4), may(5), may(6)]
    run_date = F.date_add(F.lit(may(4)), (F.col("id") % 3).cast("int"))
    df = spark.range(3000).select(
        run_date.alias("run_date"), F.col("id").cast("double").alias("value"), "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.dated_report("values", df, [F.desc("value")], run_date=days)
    assert len([*Path(output, "reports/values/run_date=2026-05-04").glob("*.csv")]) > 1

    with settings(spark, {BYTE_ORDER_MARK_SETTING: "true"}):
        overwrite_result = warehouse.dated_report(
            "values", df.filter("id = 2"), ["id"], run_date=days[1:]
        )
    assert overwrite_result.counts == {may(5): 0, may(6): 1}
    assert read_report_columns(output, "values/run_date=2026-05-04", "value") == [
        *zip(range(2997, -1, -3))
    ]
    [header_only_file] = Path(output, "reports/values/run_date=2026-05-05").glob(
        "*.csv"
    )
    assert header_only_file.read_text(encoding="utf-8") == "\ufeffvalue,id\n"
    assert read_report_columns(output, "values/run_date=2026-05-06", "\ufeffvalue") == [
        (2,)
    ]
