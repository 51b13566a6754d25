"""CTEs and SQL expressions shared by the DuckDB reference queries."""


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def finite_columns(columns: str) -> str:
    """Return a select list that nulls non-finite values in the comma-separated ``columns``, preserving their names."""
    return ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in columns.split(", ")
    )


QUOTE_COLUMNS = "price, open_price, high_price, low_price, volume, vwap"
LATEST_RUN = "(SELECT max(run_date) FROM fund_holdings)"
PREVIOUS_RUN = (
    f"(SELECT max(run_date) FROM fund_holdings WHERE run_date < {LATEST_RUN})"
)

LOTS = f"""
lots AS (
    SELECT run_date, etf_ticker, row_no, upper({strip_whitespace("holding_ticker")}) AS holding_ticker, holding_name,
           shares, {finite_columns("market_value, weight_percent")}, loaded_at
    FROM fund_holdings
    WHERE isfinite(shares) AND shares > 0
),
positions AS (
    SELECT run_date, etf_ticker, holding_ticker, sum(shares) AS shares,
           sum(market_value) FILTER (market_value > 0) AS value
    FROM lots
    GROUP BY ALL
)"""

RUN_QUOTES = f"""
quote_days AS (
    SELECT run_date,
           (SELECT max(quote_date) FROM daily_quotes WHERE quote_date BETWEEN run_date - 4 AND run_date) AS quote_date
    FROM (SELECT DISTINCT run_date FROM fund_holdings)
),
run_quotes AS (
    SELECT DISTINCT run_date, ticker AS holding_ticker, {finite_columns(QUOTE_COLUMNS)}
    FROM quote_days JOIN daily_quotes USING (quote_date)
),
priced_lots AS (
    SELECT *, CASE WHEN quote_date IS NULL THEN market_value ELSE {finite_or_null("shares * price")} END AS value
    FROM lots JOIN quote_days USING (run_date) LEFT JOIN run_quotes USING (run_date, holding_ticker)
)"""

LAST_FILES = """
last_files AS (
    SELECT * FROM file_log QUALIFY row_number() OVER (PARTITION BY run_date, etf_ticker ORDER BY path DESC) = 1
)"""

SNAPSHOTS = f"""{LAST_FILES},
lags AS (
    SELECT run_date, file_date,
           len([day FOR day IN range(file_date, run_date, INTERVAL 1 DAY) IF isodow(day) < 6])
           - len([day FOR day IN range(run_date + 1, file_date + 1, INTERVAL 1 DAY) IF isodow(day) < 6]) AS lag
    FROM (SELECT DISTINCT run_date, file_date FROM last_files WHERE file_date IS NOT NULL)
),
snapshots AS (
    SELECT run_date, etf_ticker, row_no, file_date AS as_of_date, holding_ticker, holding_name,
           shares, market_value, weight_percent,
           sum(shares) OVER (PARTITION BY run_date, holding_ticker) AS total_market_shares,
           shares / total_market_shares AS contribution_ratio,
           coalesce(lag, 999)::INT AS days_lag,
           contribution_ratio >= 0.05 AND days_lag >= 3 AS data_risk
    FROM lots LEFT JOIN last_files USING (run_date, etf_ticker) LEFT JOIN lags USING (run_date, file_date)
)"""

BARS = """
listed_bars AS (
    SELECT payload_id, quote_date, fetched_at, unnest(results) AS bar, generate_subscripts(results, 1) AS place
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]') AS results
        FROM quote_payloads
        WHERE status = 200
    )
),
bars AS (
    SELECT quote_date, bar ->> 'T' AS ticker, payload_id,
           TRY_CAST(bar ->> 'c' AS DOUBLE) AS price, TRY_CAST(bar ->> 'o' AS DOUBLE) AS open_price,
           TRY_CAST(bar ->> 'h' AS DOUBLE) AS high_price, TRY_CAST(bar ->> 'l' AS DOUBLE) AS low_price,
           TRY_CAST(bar ->> 'v' AS DOUBLE) AS volume, TRY_CAST(bar ->> 'vw' AS DOUBLE) AS vwap
    FROM listed_bars
    WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY quote_date, ticker ORDER BY fetched_at DESC, payload_id DESC, place DESC
    ) = 1
)"""

LEDGER_DAYS = """
ledger_days AS (
    SELECT record_date, row_number() OVER dates AS day_no, lag(record_date) OVER dates AS previous_date
    FROM (SELECT DISTINCT record_date FROM share_ledger)
    WINDOW dates AS (ORDER BY record_date)
)"""


def flow_signal(share_change: str, price_change: str) -> str:
    """Return SQL that derives the flow signal label from the signs of the share and price changes."""
    return f"""CASE [sign({share_change}), sign({price_change})]
        WHEN [1, 1] THEN '1_buy_into_rise' WHEN [1, -1] THEN '2_buy_into_fall'
        WHEN [-1, 1] THEN '3_sell_into_rise' WHEN [-1, -1] THEN '4_sell_into_fall' ELSE '5_no_signal' END"""
