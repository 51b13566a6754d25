"""Business rules: the keyword lists, thresholds and labels used by the jobs."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

# Downloaded files

# File extensions supported by the cleaner, and the name that identifies the downloader's log file.
TEXT_EXTENSIONS = ("csv", "bin")
WORKBOOK_EXTENSIONS = ("xlsx", "xls")
DOWNLOAD_LOG_NAME = "download_log"

# Keywords used to detect the header row, and the minimum number of matches required.
HEADER_KEYWORDS = (
    "ticker",
    "symbol",
    "identifier",
    "weight",
    "shares",
    "quantity",
    "name",
    "sector",
    "price",
    "currency",
    "market value",
    "notional value",
)
MIN_HEADER_SCORE = 2

# Number of sheet rows scanned for the header and the date. In text files, the header scan covers one extra line.
HEADER_DEPTH = 300
UNLIMITED_DEPTH = 0
DATE_SHEET_ROWS = 200

# Keywords that identify a file's as-of date, and the keyword used to exclude bond maturity dates.
DATE_KEYWORDS = ("as of", "asof", "date", "holdings")
DATE_EXCLUDE_KEYWORDS = ("maturity",)

# Default issuer header aliases for each standard field. A header_aliases table overrides them.
HEADER_ALIASES = {
    "holding_ticker": (
        "Holding_Ticker",
        "Ticker",
        "Symbol",
        "Holding Ticker",
        "Security Identifier",
        "Identifier",
    ),
    "holding_name": (
        "Holding_Name",
        "Name",
        "Description",
        "Holding Name",
        "Security Name",
        "Company Name",
        "Company",
    ),
    "weight_percent": (
        "Weight_Percent",
        "Weight (%)",
        "Weight",
        "Fund Weight",
        "Weighting",
        "% of Net Assets",
    ),
    "shares": (
        "Shares",
        "Shares Held",
        "Quantity",
        "Shares/Par Value",
        "Share/ Par",
        "Share/Par",
        "Nominal",
        "Amount",
    ),
    "market_value": (
        "Market_Value",
        "Market Value",
        "MarketValue",
        "Value",
        "Notional Value",
    ),
}

# Cell values treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

# Case-insensitive ticker substrings that identify total, cash and footer rows.
JUNK_TICKER_FRAGMENTS = ("total", "cash", "--", "nan", "as of", "asof", "date", "#")

# Sort order of the statuses in the freshness report.
STATUS_ORDER = (
    "unknown",
    "no_ticker_column",
    "read_failed",
    "stale",
    "anomalous",
    "fresh",
)


class CleaningRules(NamedTuple):
    """Settings for parsing and cleaning a downloaded file."""

    junk: Sequence[str] = JUNK_TICKER_FRAGMENTS
    aliases: Mapping[str, str] = (
        {}
    )  # header-to-field mappings that extend or override the alias table
    header_keywords: Sequence[str] = HEADER_KEYWORDS
    header_depth: int = HEADER_DEPTH


# Default candidates for a cleaning rule trial. Each entry lists the settings it overrides.
EXAMPLE_TRIALS = {
    "aliases": {
        "aliases": dict.fromkeys(("TICKER", "SYMBOL", "IDENTIFIER"), "holding_ticker")
    },
    "keywords": {
        "header_keywords": sorted(
            {*HEADER_KEYWORDS, "weighting", "nominal"} - {"name", "shares"}
        )
    },
    "depth": {"header_depth": UNLIMITED_DEPTH},
    "junk": {"junk": sorted({*JUNK_TICKER_FRAGMENTS, "usd"} - {"nan"})},
}

# Snapshots and reports

# A lot is flagged as a data risk when it reaches both this fraction of its security's total and this lag in weekdays.
RISKY_CONTRIBUTION_THRESHOLD = 0.05
STALE_LAG_THRESHOLD = 3
UNKNOWN_LAG = 999
RATIO_TOLERANCE = 0.0001

# Maximum age of a run's quotes, in calendar days before the run date.
QUOTE_LOOKBACK_DAYS = 4

# Share changes that round to zero at this precision are treated as floating-point noise.
SHARE_DECIMALS = 4

# Default tickers treated as cash or currency. A currency_codes table overrides them.
CURRENCY_CODES = (
    "AUD",
    "BRL",
    "CAD",
    "CHF",
    "CNY",
    "DKK",
    "EUR",
    "GBP",
    "HKD",
    "IDR",
    "ILS",
    "INR",
    "JPY",
    "KRW",
    "MXN",
    "MYR",
    "NOK",
    "NZD",
    "PHP",
    "SEK",
    "SGD",
    "THB",
    "TRY",
    "TWD",
    "USD",
    "VND",
    "ZAR",
    "CASH",
    "CURRENCY",
    "MONEY",
)

# Defaults for the top holdings, watch list and theme reports.
TOP_HOLDINGS = 50
WATCH_LIST = ("VZ", "PFE", "BBAI", "ONDS")
THEMES = ("nuclear", "uranium", "quantum", "solid state")

# Default point-in-time lookup date for the Python API. The CLI requires an explicit date.
EXAMPLE_HOLDING_DAY = date(2026, 3, 29)

# Downloads

# Default run date for download planning in the Python API. The CLI requires an explicit date.
DOWNLOAD_RUN_DATE = date(2026, 4, 9)
DOWNLOAD_ATTEMPTS = 4

# Matches a date embedded in a URL so it can be replaced with the requested date.
URL_DATE_PATTERN = r"202\d{5}"

# Two issuers need special handling: one uses an export portal, the other requires a browser.
PORTAL_HOST = "norvale.example"
PORTAL_PRODUCT_PATH = "/financial-products/etfs/"
PORTAL_EXPORT_PATH = "/financial-products/etfs/holdings/main/holdings/"
PORTAL_AUDIENCES = ("Institutional", "Advisor", "investors", "individualInvestor")
BROWSER_HOST = "brindlock.example"
BROWSER_PAGE_PATH = "/downloads/holdings/"

# Indicators that a URL or response is a file download rather than a web page.
DOWNLOAD_EXTENSIONS = (".pdf", ".csv", ".xlsx", ".xls")
DIRECT_LINK_HINTS = ("filetype=csv", "datatype=fund", "full-holdings")
BINARY_CONTENT_TYPES = (
    "application/pdf",
    "text/csv",
    "application/csv",
    "spreadsheet",
    "ms-excel",
    "vnd.openxmlformats-officedocument",
    "octet-stream",
)

# Points added to a link's score for each matching phrase.
LINK_PHRASE_POINTS = {
    "fund holdings": 150,
    "export data": 150,
    "view all holdings": 140,
    "action=download": 90,
    "/holdings/": 80,
    "portfolio holdings": 80,
    "complete holdings": 70,
    " csv": 60,
    "contentdetail?contentid=": 15,
    "ticker=": 12,
    "portfolio": 10,
}

# Points for signals other than phrase matches: portal export, whole-word match, file URL and binary content type.
PORTAL_DOWNLOAD_POINTS = 260
LINK_SIGNAL_POINTS = {
    "portal_download": PORTAL_DOWNLOAD_POINTS,
    "holding_word": 120,
    "file_url": 45,
    "binary_type": 35,
}

# Phrases that indicate fund literature rather than a holdings file, and the penalty per match.
LITERATURE_PHRASES = (
    "annual report",
    "brochure",
    "commentary",
    "fact sheet",
    "factsheet",
    "marketing",
    "news",
    "overview",
    "performance",
    "press release",
    "prospectus",
    "proxy",
    "quarterly commentary",
    "semi-annual",
    "summary prospectus",
)
LITERATURE_POINTS = -90

# Points for all link scoring rules, keyed by signal name or phrase.
LINK_POINTS = {
    **LINK_SIGNAL_POINTS,
    **LINK_PHRASE_POINTS,
    **dict.fromkeys(LITERATURE_PHRASES, LITERATURE_POINTS),
}

# Link score thresholds, bonuses for links captured after a click, and the maximum links tried per job.
PAGE_LINK_THRESHOLD = 60
NETWORK_LINK_THRESHOLD = 45
RESPONSE_SCORE_THRESHOLD = 120
PAGE_CLICK_BONUS = 40
NETWORK_CLICK_BONUS = 80
MAX_STATIC_LINKS = 20
MAX_BROWSER_LINKS = 24

# False positives to ignore when extracting a fund's ticker from a product page.
TICKER_STOPWORDS = (
    "ARCA",
    "CUSIP",
    "ETF",
    "ETP",
    "NASDAQ",
    "NAV",
    "NYSE",
    "QQQ",
    "US",
    "USD",
)

# Content sniffing: preview lengths and markers used to classify a response as a holdings CSV or an HTML page.
PREVIEW_CHARACTERS = 4000
HTML_PREVIEW_CHARACTERS = 3000
CSV_MARKERS = (
    "Fund Ticker,",
    "Security Identifier,",
    "Holding Ticker,",
    "Shares/Par Value,",
    "MarketValue,",
    "Weight,",
)
HTML_MARKERS = (
    "<!doctype html",
    "<html",
    "<head",
    "<body",
    "select your role",
    "visit site",
    "skip to main content",
)

# Minimum size of a valid download in bytes, overall and per extension.
MIN_FILE_BYTES = 200
MIN_BYTES_BY_EXTENSION = {".bin": 1000, ".xlsx": 2500, ".xls": 2500, ".pdf": 5000}

# Maximum file name length, and the device names reserved by Windows.
MAX_NAME_LENGTH = 120
RESERVED_NAME_PATTERN = "CON|PRN|AUX|NUL|COM[1-9]|LPT[1-9]"
