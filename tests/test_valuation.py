"""Check the valuation of holdings at market prices against hand-computed results."""

import math

from basketwatch.plans import valuation
from tests.comparing import assert_rows_equal
from tests.support import may


def test_average_cost_adjusts_for_purchases_and_splits_but_not_sales(spark, tables):
    history = [
        (4, 100, 10, None),
        (5, 120, 23, 22),
        (6, 240, 11.5, 0),
        (7, 240, math.nan, 9),
        (8, 200, 15, None),
    ]
    path = tables.add(
        "share_ledger",
        [
            (may(day), "ALFA", shares, price, *[None] * 4, vwap)
            for day, shares, price, vwap in history
        ],
    )
    assert_rows_equal(
        valuation.security_cost_basis(spark, path).drop("holding_ticker"),
        [
            (may(4), 100.0, 10.0, 10.0, 1.0, 0.0, 0.0),
            (may(5), 120.0, 22.0, 12.0, 23 / 12, 0.0, 0.0),
            (may(6), 240.0, 11.5, 6.0, 11.5 / 6, 0.0, 0.0),
            (may(8), 200.0, 15.0, 6.0, 2.5, 600.0, 240.0),
        ],
    )


def test_infers_file_date_from_closing_prices_matching_most_lots(spark, tables):
    closes = {1: (10, 20), 4: (10, 20), 5: (11, 20), 8: (12, 21)}
    tables.add(
        "daily_quotes",
        [
            (may(day), *quote)
            for day, prices in closes.items()
            for quote in zip("AB", prices)
        ]
        * 2,
    )
    tables.add(
        "file_log", [("1", may(7), "TIED", may(1)), ("2", may(7), "WRONG", may(6))]
    )
    values_by_fund = {
        "TIED": (10.01, 20),
        "UNDATED": (10, 20),
        "WRONG": (11, 20),
        "HALF": (10.02, 20),
        "EARLY": (12, 21),
    }
    lots = [
        (may(7), fund, ticker, 1, value)
        for fund, values in values_by_fund.items()
        for ticker, value in zip("ab", values)
    ]
    assert_rows_equal(
        valuation.price_implied_dates(spark, tables.add_holdings(lots)).drop(
            "run_date"
        ),
        [
            ("TIED", may(1), may(1), 2, 2, "confirmed"),
            ("UNDATED", None, may(4), 2, 2, "recovered"),
            ("WRONG", may(6), may(5), 2, 2, "differs"),
            ("HALF", None, None, None, None, "undetermined"),
            ("EARLY", None, None, None, None, "undetermined"),
        ],
    )


def test_tracking_difference_compares_fund_with_family_over_same_period(spark, tables):
    closes = {4: (10, 10), 5: (20, 10), 6: (20, 10)}
    tables.add(
        "daily_quotes",
        [
            (may(day), *quote)
            for day, prices in closes.items()
            for quote in zip("AB", prices)
        ],
    )
    funds = {
        "EVEN": ((1, 1), (4, 5, 6)),
        "TILTED": ((1, 3), (4, 5, 6)),
        "SKIPS": ((2, 2), (4, 6)),
    }
    lots = [
        (may(day), fund, *lot)
        for fund, (shares, days) in funds.items()
        for day in days
        for lot in zip("AB", shares)
    ]
    assert_rows_equal(
        valuation.fund_tracking_difference(spark, tables.add_holdings(lots)).drop(
            "previous_date"
        ),
        [
            ("EVEN", may(5), "EVEN", 2, 0.5, 0.375, 0.125, 0.125),
            ("TILTED", may(5), "EVEN", 2, 0.25, 0.375, -0.125, -0.125),
            ("EVEN", may(6), "EVEN", 2, 0.0, 0.0, 0.0, 0.125),
            ("TILTED", may(6), "EVEN", 2, 0.0, 0.0, 0.0, -0.125),
            ("SKIPS", may(6), "EVEN", 1, 0.5, 0.5, 0.0, 0.0),
        ],
    )
