"""Small input tables generated with a fixed seed, mostly from edge-case values.

All data is synthetic, including the corrupt files and error pages.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import ALIASES, may_timestamp, may, make_quote_payload, make_workbook

FUNDS = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "aaa",
    "ccc 主题",
    "E/F=1",
    "\U0001d400X",
    "\uff21X",
]
TICKERS = [
    "ALFA",
    " alfa",
    "ALFA\u3000",
    "VZ",
    "vz\t",
    "PFE",
    "0700",
    "700",
    "USD",
    "XCASH",
    "-",
    "AAA",
    "BBB",
    "CCC",
]
NAMES = [
    None,
    "",
    " ",
    "Alfa Corp",
    " Alfa Corp\xa0",
    'A "B", C\nD',
    "NUCLEAR Quantum",
    "Solid State 电池",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -5.0]
RUN_DATES = [may(1), may(4), may(7), may(10), may(12)]


def write(tables):
    chance = random.Random(11)
    tables.add("header_aliases", ALIASES.items())
    tables.add("currency_codes", [("USD",), ("EUR",)])
    for name, generate_rows in {
        "fund_holdings": _generate_holdings,
        "file_log": _generate_file_log,
        "daily_quotes": _generate_quotes,
        "share_ledger": _generate_ledger,
        "quote_payloads": _generate_payloads,
        "raw_files": _generate_raw_files,
        "manifest_lines": _generate_manifest,
        "fund_pages": _generate_pages,
        "link_captures": _generate_captures,
        "fetch_responses": _generate_responses,
    }.items():
        tables.add(name, list(generate_rows(chance)))
    return tables.path


def _random_number(chance, normal_value, edge_case_rate=0.2):
    return (
        chance.choice(EDGE_CASE_NUMBERS)
        if chance.random() < edge_case_rate
        else float(normal_value)
    )


def _generate_holdings(chance):
    for day in RUN_DATES:
        for fund in chance.sample(FUNDS, 8):
            for row_no in range(1, chance.choice([2, 6, 15, 25])):
                shares = _random_number(
                    chance, chance.choice([10, 10, 20, 190, 10.00001, 0.125, 3e9])
                )
                market_value = _random_number(
                    chance,
                    (shares or 1) * chance.choice([4, 4, 4.5, 400]),
                    1 if fund == "DDD" else 0.2,
                )
                weight = _random_number(chance, chance.choice([0.25, 5, 5, 25]))
                loaded_at = may_timestamp(day.day, 23, 59) + timedelta(
                    minutes=chance.choice([0, 0, 1])
                )
                ticker = chance.choice(TICKERS)
                name = chance.choice(NAMES)
                yield day, fund, row_no, ticker, name, shares, market_value, weight, "f", loaded_at
    yield may(
        8
    ), "AAA", 1, "ALFA", "a run without any lot", 0.0, 1.0, 100.0, "f", may_timestamp(8)


def _generate_file_log(chance):
    for day in map(may, range(1, 13)):
        for fund in FUNDS:
            for file_index in range(chance.choice([0, 1, 1, 2])):
                file_dates = [
                    day - timedelta(days=age) for age in (-2, -1, 0, 1, 2, 3, 4, 5, 6)
                ]
                yield f"{day}/{fund}/{file_index}", day, fund, chance.choice(
                    [None, date(2079, 1, 1), *file_dates]
                )


def _generate_quotes(chance):
    for day in (may(2), may(4), may(6), may(11), may(13)):
        for ticker in chance.sample(
            ["ALFA", "alfa", "VZ", "PFE", "0700", "AAA", "BBB", "GONE"], 7
        ):
            quote = (
                day,
                ticker,
                *(_random_number(chance, chance.randint(1, 50)) for _ in range(6)),
            )
            yield from [quote] * chance.choice([1, 2])


def _generate_ledger(chance):
    for ticker in [*TICKERS, " usd", "Petty cash"]:
        shares, price = 1000.0, 64.0
        for day in [*range(1, 8), *range(9, 25)]:
            split_ratio = chance.choice([1] * 12 + [2, 0.5])
            shares = shares * split_ratio + chance.choice([0, 1, 1, 2, 3, -1])
            price = price / split_ratio + chance.choice([0, 0.25, -0.25])
            if chance.random() < 0.92:
                total_shares = (
                    chance.choice(EDGE_CASE_NUMBERS[1:])
                    if chance.random() < 0.04
                    else shares
                )
                yield may(day), ticker, total_shares, *(
                    _random_number(chance, price, 0.1) for _ in range(6)
                )


def _generate_payloads(chance):
    for payload_id in range(60):
        valid_body = make_quote_payload(
            *(
                (
                    chance.choice(["ALFA", "alfa", "VZ", "PFE", None]),
                    chance.randint(1, 99),
                )
                for _ in range(3)
            )
        )
        edge_case_bodies = [
            None,
            "",
            "null",
            "[]",
            "{}",
            '{"results":[]}',
            '{"Results":[{"T":"VZ"}]}',
            '{"results":[{"T":"0700"},null]}',
        ]
        malformed_bodies = [
            valid_body[:-1],
            valid_body[:-9],
            valid_body + "x",
            valid_body + "," + valid_body,
            valid_body.replace('"', "'"),
        ]
        body = chance.choice([valid_body] * 10 + edge_case_bodies + malformed_bodies)
        yield payload_id, may(chance.choice([3, 7, 8, 13])), chance.choice(
            [200] * 6 + [500, None]
        ), body, may_timestamp(chance.choice([13, 14]))


def _generate_raw_files(chance):
    headers = [
        ["Ticker", "Name", "Shares", "Market Value"],
        [" Symbol\xa0", "Company", "Quantity", "Weight (%)", ""],
        ["Name", "Identifier", "Ticker", "Shares Held"],
        ["Ticker", "Weight (%)"],
        ["TICKER", "Name", "Shares"],
        ["Ticker"],
    ]
    preambles = [
        "",
        "Example Fund",
        "As of 6-May-26",
        "AsOf Sept 9 2014",
        "Holdings 13/5/2026",
        "Date 2026-02-30 or 2026-05-06",
        "Maturity date 1/2/2079",
        "updated: Smarch 6, 2026",
        "as of 5/6/202",
        "Holdings as of May 06, 2026",
        "name_x price名",
    ]
    cells = [
        "ALFA",
        " beta ",
        "0700",
        "NANO",
        "NA",
        "",
        "Total",
        "10",
        "$1,200.50",
        "5%",
        "(5)",
        "-3",
        "1e3",
        "5d",
        ".5",
        " 7 ",
    ]
    quoted_cells = [
        '"a,b;c|d\te"',
        '"two\r\nlines"',
        '"say ""x"""',
        'in"side',
        '""',
        '"1,000"',
        '"bad"tail',
        '"unclosed',
    ]
    for file_index in range(150):
        day = chance.choice([may(7), may(8), may(11)])
        header = chance.choice(headers)
        name = chance.choice(
            [
                "AAA",
                "AAA core",
                "x/BBB",
                "ccc 主题",
                "US Tech QQQM",
                "DDDDDDD.v2",
                "Download_Log",
            ]
        )
        extension = chance.choice(
            ["csv"] * 6 + ["CSV", "bin", "xlsx", "xlsx", "xls", "txt"]
        )
        cell_pool = cells if extension == "xlsx" else cells * 3 + quoted_cells
        widths = [len(header)] * 5 + [0, 1, len(header) + 1]
        rows = [[line] for line in chance.sample(preambles, chance.randint(0, 3))] + [
            header
        ]
        rows += [
            chance.choices(cell_pool, k=chance.choice(widths))
            for _ in range(chance.choice([0, 1, 5, 20]))
        ]
        text = chance.choice(["\n", "\r\n", "\r"]).join(
            map(chance.choice(",\t;|").join, rows)
        )
        content = (
            make_workbook(rows)
            if extension == "xlsx"
            else (chance.choice(["", "\ufeff"]) + text).encode()
        )
        corrupt_contents = [
            b"",
            content[: len(content) // 2],
            content.replace(b"e", b"\xffe", 2),
            b"<HTML>\n<p>paused</p>\n" * 12,
        ]
        content = chance.choice(
            [content] * 16
            + corrupt_contents
            + [b'\n \n{ "cusip" : null }' * 12, b"x" * 300]
        )
        yield f"downloads/{day}/{file_index}/{name}.{extension}", day, content, may_timestamp(
            day.day
        )


BASE_URLS = [
    "https://www.norvale.example",
    "http://WWW.Brindlock.example",
    "https://funds.example",
]
PATHS = [
    "",
    "/",
    "/us/financial-products/etfs/a-fund.HTML",
    "/downloads/holdings/x.csv",
    "/a/b.PDF?x=1#top",
    "/a.csv/b",
    "/us/financial-products/etfs/holdings/main/holdings/0?action=&action=DownLoad&ticker=A",
    "/f_20240101_202500001.xlsx",
    "/us/financial-products/etfs/holdings/main/holdings/0?reaction=download&action=view",
    "/full-holdings?fileType=csv",
    "/a%2Exls",
    "/100%.csv",
    "/news/portfolio#holdings",
    "/a/.csv",
    "?dataType=fund/x",
    "/shareholdings",
]
LINK_TEXTS = [
    None,
    "",
    "Download CSV",
    "Fund Holdings",
    "下载holdings",
    "Summary Prospectus",
    "View all holdings",
    "Export data",
]
CONTENT_TYPES = [
    None,
    "",
    "text/html",
    "Text/CSV; charset=utf-8",
    "application/pdf",
    "application/vnd.ms-excel",
    "text/plain",
]


def _random_url(chance):
    return chance.choice(BASE_URLS) + chance.choice(PATHS)


def _generate_manifest(chance):
    labels = [
        "",
        " AAA",
        "\tAAA core",
        "\u3000US Tech QQQM",
        " com3",
        " a/b:\x01c..",
        " ...",
        " 主题BB与CCC",
        " DDDDDDD",
        " " + "x" * 119 + " y",
    ]
    edge_case_lines = [
        "",
        " \t",
        "# https://funds.example",
        "HTTPS://funds.example AAA",
        "http:// x",
        "no url",
        "a/b/",
    ]
    for job_id in range(70):
        if job_id % 7 == 0:
            yield job_id, chance.choice(edge_case_lines)
        else:
            yield job_id, chance.choice(["", "\xa0"]) + _random_url(
                chance
            ) + chance.choice(labels)


def _generate_pages(chance):
    html_templates = [
        '<a href="{url}">{text}</a>',
        "<A class=x HREF='../../up/./{name}.csv#f'> {text} <b>&amp;&nbsp;</b> <!-- c --> more</A>",
        "<a href=//cdn.example/holdings/{name}.xlsx>{text}",
        '<a title="a > b href=no" data-href="no" href=" ?tab=1&amp;b=2 "></a>',
        '<a href="&#32;">blank</a>',
        '<a name="top">none</a>',
        '<a href="mailto:desk@funds.example">a < b</a>',
        '<a href="#main">two\n  words</a>',
        '<a href="..">up</a>',
        '<abbr href="/no">x</abbr>',
        '<img alt="<a href=/no>">',
        '<!-- <a href="/old/holdings/{name}.xls">old</a> -->',
        '<script>x = "<a href=/s/holdings/{name}.CSV.bak>";</script>',
        " /contentdetail?contentId=1 /x/ContentDetail?contentid={name}#z ",
        "<p>Fund ticker\uff1a {name}</p>",
        "<p>Ticker: NYSE</p>",
        '{{"symbol" = "{name}"}}',
        "<p>{name}\nFund description</p>",
        "<p>名Ticker {name}7</p>",
    ]
    for job_id in range(60):
        html = "".join(
            template.format(
                url=_random_url(chance),
                text=chance.choice(LINK_TEXTS) or "",
                name=chance.choice(["abc", "QQQ", "LONGERX"]),
            )
            for template in chance.choices(
                html_templates, k=chance.choice([0, 3, 8, 150])
            )
        )
        url = chance.choice([BASE_URLS[0] + PATHS[2], _random_url(chance)])
        yield job_id, chance.choice(
            [" rsp ", "ETF", "My Fund", "My Fund", "ticker: x"]
        ), url, chance.choice([html] * 9 + [None])


def _generate_captures(chance):
    for job_id in range(4):
        for seq in range(90 * job_id):
            origin = chance.choice(["dom", "network"])
            clicked = chance.random() < 0.3
            yield job_id, seq, origin, clicked, _random_url(chance), chance.choice(
                LINK_TEXTS
            ), chance.choice(CONTENT_TYPES)


def _generate_responses(chance):
    csv_body = b"Ticker,Name,Weight,Shares\n" + b"ALFA,Alfa Corp,1,10\n" * 300
    bodies = [
        None,
        b"",
        csv_body,
        csv_body,
        csv_body[:150],
        b"a,b,c,d,e,Ticker\n\xff" * 20,
        b"<!DOCTYPE html>\n" * 400,
        b"x\n" * 3000,
        "字".encode() * 3994 + b"Weight,",
        "字".encode() * 3993 + b"Weight,",
        b" " * 2996 + b"<html",
    ]
    dispositions = [None] * 6 + [
        "inline",
        'attachment; filename="a.b.CSV "',
        "FILENAME=plain",
        "filename=x.pdf; filename*=utf-8''a+b%2Etxt",
    ]
    for job_id in range(3, 75):
        for attempt, seq in chance.sample(
            [(attempt, seq) for attempt in range(5) for seq in range(2)],
            chance.randint(0, 6),
        ):
            kind = chance.choice(["entry", "direct-link", "static-dom"])
            status = chance.choice([200] * 5 + [None, 404, 429, 600])
            fetched_at = datetime(2026, 4, 9, 6, 40, tzinfo=UTC) + timedelta(
                minutes=5 * chance.randint(0, 6)
            )
            response_metadata = (
                chance.choice([_random_url(chance)] * 9 + [None]),
                status,
                chance.choice(CONTENT_TYPES),
                chance.choice(dispositions),
            )
            response = (
                job_id,
                attempt,
                seq,
                kind,
                chance.choice([_random_url(chance)] * 9 + ["nowhere"]),
                *response_metadata,
                chance.choice(bodies),
                fetched_at,
            )
            yield from [response] * chance.choice([1, 1, 2])
