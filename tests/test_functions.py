"""Edge-case tests for column expressions."""

import math
import random
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwatch.functions import dates, numbers, text, urls
from tests.support import may_timestamp, may, settings


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (
                        row[0]
                        for row in input_df.select(expression(F.col("value"))).collect()
                    ),
                )
            )
            == cases
        )

    return assert_expression


def test_weekday_lag_matches_numpy_in_both_directions(spark):
    pairs = list(product(map(may, range(1, 23)), repeat=2))
    lags = (
        spark.createDataFrame(pairs, "start date, end date")
        .select(dates.weekday_lag("start", "end"))
        .collect()
    )
    assert [row[0] for row in lags] == [np.busday_count(*pair) for pair in pairs]


def test_previous_weekday_skips_weekends(check):
    check(
        dates.previous_weekday,
        {may(8): may(7), may(9): may(8), may(10): may(8), may(11): may(8)},
        "date",
    )
    assert dates.weekdays_before(may(5), 4) == [
        may(4),
        may(1),
        date(2026, 4, 30),
        date(2026, 4, 29),
    ]
    assert dates.weekdays_before(may(4), 1) == [may(1)]


def test_utc_date_ignores_session_time_zone(spark, check):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        check(
            dates.utc_date,
            {may_timestamp(7, 23, 59): may(7), may_timestamp(8, 0, 0): may(8)},
            "timestamp",
        )


def test_parses_leftmost_date_from_text(check):
    valid_inputs = [
        "6-May-2026",
        "06-MAY-26",
        "May 6, 2026",
        "may\xa006 26",
        "x2026-05-06y",
        "5/6/2026",
        "05/06/26 or 1/1/20",
    ]
    invalid_inputs = [
        "",
        "Smarch 6, 2026",
        "2026-02-30 or 2026-05-06",
        "5/6/202",
        "13/13/2026",
        "0000-01-01",
        "0/6/2026",
    ]
    edge_cases = {
        "13/5/2026": may(13),
        "Sept 9 2014": date(2014, 9, 9),
        "1/2/79": date(2079, 1, 2),
    }
    check(
        dates.leftmost_date,
        {
            **dict.fromkeys(valid_inputs, may(6)),
            **dict.fromkeys(invalid_inputs),
            **edge_cases,
        },
    )


def test_parses_formatted_numbers(check):
    valid_cases = {
        "$1,200.50": 1200.5,
        "5%": 5.0,
        "\u3000-.5\t": -0.5,
        "+1.E3": 1000.0,
        "0700": 700.0,
    }
    invalid_inputs = [
        None,
        "",
        "-",
        ".",
        "(5)",
        "5d",
        "1f",
        "NaN",
        "Infinity",
        "0x10",
        "1 000",
        "1e",
    ]
    check(
        lambda cell: numbers.parse_numbers(F.array(cell))[0],
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_rounding_matches_numpy_and_does_not_overflow(check):
    cases = {
        value: float(np.round(value, 4))
        for value in (0.00015, 0.00025, 0.00001, 100.001 - 100, -7.77775)
    }
    check(
        lambda value: numbers.round_half_even(value, 4),
        {**cases, 1e308: 1e308},
        "double",
    )
    check(
        lambda value: numbers.round_half_even(value, 4).cast("string"),
        {-0.00001: "0.0"},
        "double",
    )


def test_plain_text_avoids_scientific_notation_except_for_extreme_values(check):
    cases = {
        12.5: "12.5",
        1e7: "10000000.0",
        -58425221.1134: "-58425221.1134",
        1e300: "1.0E300",
        None: None,
    }
    cases |= {0.0: "0.0", 2.5e-4: "0.00025", -1e-9: "-0.000000001", 1e-300: "1.0E-300"}
    check(numbers.plain_text, cases, "double")


def test_stable_sum_is_order_independent(spark):
    rng = random.Random(1)
    values = [round(rng.uniform(0, 1e7), 5) for _ in range(500)]
    rows = [
        (permutation_id, value)
        for permutation_id in range(12)
        for value in rng.sample(values, len(values))
    ]
    sums = (
        spark.createDataFrame(rows, "n int, value double")
        .groupBy("n")
        .agg(numbers.stable_sum("value"))
        .collect()
    )
    assert list({row[1] for row in sums}) == [
        pytest.approx(math.fsum(values), abs=1e-6)
    ]


def test_ticker_normalization_trims_unicode_whitespace_and_uppercases(check):
    cases = {
        "vz": "VZ",
        "\u3000 brk.b\xa0\t": "BRK.B",
        "vz\x85": "VZ",
        "a b": "A B",
        "é": "É",
        " ": "",
        None: None,
    }
    check(text.normal_ticker, cases)


def test_decode_text_drops_only_bom_and_invalid_bytes(check):
    # Synthetic inputs with deliberately malformed UTF-8.
    cases = {
        b"\xef\xbb\xbfa": "a",
        b"a\xffb\xe4\xb8": "ab",
        b"\xef\xbf\xbd\xff": "\ufffd",
        b"": "",
    }
    check(text.decode_text, cases, "binary")


def test_resolves_relative_references_per_rfc_3986(check):
    same_host_cases = {
        "g": "/b/c/g",
        "./g": "/b/c/g",
        "g/": "/b/c/g/",
        "/g": "/g",
        "?y": "/b/c/d;p?y",
        "g?y#s": "/b/c/g?y",
        "#s": "/b/c/d;p?q",
        ";x": "/b/c/;x",
        ".": "/b/c/",
        "./": "/b/c/",
        "..": "/b/",
        "../g": "/b/g",
        "../..": "/",
        "../../../g": "/g",
        "/./g": "/g",
        "/../g": "/g",
        "g.": "/b/c/g.",
        "..g": "/b/c/..g",
        "./g/.": "/b/c/g/",
        "g/../h": "/b/c/h",
        "g;x=1/../y": "/b/c/y",
        "g?y/../x": "/b/c/g?y/../x",
        "g//h": "/b/c/g//h",
    }
    external_cases = {
        "g:h": "g:h",
        "//g": "http://g",
        "https://x/y/../z": "https://x/z",
        "mailto:a/../b": "mailto:a/../b",
    }
    cases = {
        link: f"http://a{path}" for link, path in same_host_cases.items()
    } | external_cases
    check(lambda link: urls.resolve_url(F.lit("http://a/b/c/d;p?q#f"), link), cases)


def test_suffix_returns_lowercase_file_extension(check):
    check(
        urls.suffix,
        {"a.b/c.tar.GZ": ".gz", "a.b/c": None, ".csv": None, "c.": None, "": None},
    )
