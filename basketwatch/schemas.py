"""Explicit schemas for the input and output tables. Schema inference is never used."""

QUOTE_COLUMNS = ("price", "open_price", "high_price", "low_price", "volume", "vwap")
MEASURE_COLUMNS = ("shares", "market_value", "weight_percent")
HOLDING_COLUMNS = ("holding_ticker", "holding_name", *MEASURE_COLUMNS)

_QUOTE_FIELDS_DDL = ", ".join(f"{name} double" for name in QUOTE_COLUMNS)
_HOLDING_FIELDS_DDL = "holding_ticker string, holding_name string, shares double, market_value double, weight_percent double"

QUOTES_SCHEMA = f"quote_date date, ticker string, {_QUOTE_FIELDS_DDL}"
LEDGER_SCHEMA = f"record_date date, holding_ticker string, total_market_shares double, {_QUOTE_FIELDS_DDL}"
RAW_FILES_SCHEMA = "path string, run_date date, content binary, saved_at timestamp"

INPUT_TABLE_SCHEMAS = {
    "fund_holdings": f"run_date date, etf_ticker string, row_no int, {_HOLDING_FIELDS_DDL}, path string, loaded_at timestamp",
    "file_log": "path string, run_date date, etf_ticker string, file_date date",
    "daily_quotes": QUOTES_SCHEMA,
    "share_ledger": LEDGER_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "quote_payloads": "payload_id bigint, quote_date date, status int, body string, fetched_at timestamp",
    "manifest_lines": "job_id bigint, line string",
    "fund_pages": "job_id bigint, page_name string, url string, html string",
    "link_captures": (
        "job_id bigint, seq int, origin string, after_click boolean, url string, link_text string, content_type string"
    ),
    "fetch_responses": (
        "job_id bigint, attempt int, seq int, kind string, url string, final_url string, status int, "
        "content_type string, content_disposition string, body binary, fetched_at timestamp"
    ),
    "header_aliases": "header string, field string",
    "currency_codes": "code string",
}

DOWNLOADS_SCHEMA = f"{RAW_FILES_SCHEMA}, job_id bigint, name string, attempt int, file_name string, file_url string, kind string"
MASTER_HOLDINGS_SCHEMA = f"etf_ticker string, row_no int, {_HOLDING_FIELDS_DDL}"
CLEANED_HOLDINGS_SCHEMA = (
    f"path string, row_no int, run_date date, etf_ticker string, {_HOLDING_FIELDS_DDL}"
)
FILE_LOG_SCHEMA = INPUT_TABLE_SCHEMAS["file_log"]
SNAPSHOTS_SCHEMA = (
    f"run_date date, etf_ticker string, row_no int, as_of_date date, {_HOLDING_FIELDS_DDL}, total_market_shares double, "
    f"contribution_ratio double, days_lag int, data_risk boolean, reported_value double, quote_date date, {_QUOTE_FIELDS_DDL}"
)
POSITION_VERSIONS_SCHEMA = "etf_ticker string, holding_ticker string, valid_from date, valid_to date, shares double, last_seen date"
SAVED_FILES_SCHEMA = (
    "file_name string, content binary, size_bytes bigint, is_valid boolean"
)
FILE_STATUS_SCHEMA = (
    f"{FILE_LOG_SCHEMA}, expected_date date, status string, row_count bigint"
)
REJECTED_FILES_SCHEMA = (
    "path string, run_date date, etf_ticker string, problem string, detail string"
)
REJECTED_PAYLOADS_SCHEMA = "payload_id bigint, quote_date date, fetched_at timestamp, status int, problem string, body string"
METRICS_SCHEMA = "run_date date, holding_ticker string, figure string, value double"
REVISIONS_SCHEMA = "run_date date, holding_ticker string, figure string, value_before double, value_after double"

LIVE_LEDGER_SCHEMA = f"record_date date, holding_ticker string, total_market_shares double, lot_count bigint, {_QUOTE_FIELDS_DDL}"
LIVE_QUOTES_SCHEMA = (
    f"{QUOTES_SCHEMA}, fetched_at timestamp, payload_id bigint, position int"
)
RECENT_POSITIONS_SCHEMA = "run_date date, etf_ticker string, holding_ticker string, shares double, batch_id bigint"
TRADES_SCHEMA = (
    "etf_ticker string, holding_ticker string, run_date date, previous_date date, "
    "shares_today double, shares_prev double, delta_shares double"
)
FETCH_HEALTH_SCHEMA = (
    "host string, period_start timestamp, requests bigint, timeouts bigint, http_errors bigint, "
    "throttled bigint, body_bytes bigint, period_date date"
)
