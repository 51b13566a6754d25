"""DuckDB SQL reference queries for the exposure reports."""

from basketwatch.plans.inputs_sql import (
    LATEST_RUN,
    LOTS,
    QUOTE_COLUMNS,
    RUN_QUOTES,
    SNAPSHOTS,
)

CROWDING = f"""
WITH {LOTS}, {RUN_QUOTES}
SELECT run_date AS snapshot_date, holding_ticker, holding_name, quote_date,
       coalesce(sum(value), 0) AS total_market_value, count(DISTINCT etf_ticker) AS held_by_etf_count
FROM priced_lots
WHERE holding_name IS NOT NULL
GROUP BY ALL
"""

TOP_HOLDINGS = f"""
SELECT row_number() OVER (ORDER BY total_market_value DESC, holding_ticker, holding_name)::INT AS rank,
       holding_ticker, holding_name, total_market_value, held_by_etf_count
FROM ({CROWDING})
WHERE snapshot_date = {LATEST_RUN}
QUALIFY rank <= 50
"""

WATCHLIST_HOLDERS = f"""
WITH {LOTS}, {RUN_QUOTES}, {SNAPSHOTS}
SELECT etf_ticker, row_no, holding_ticker,
       row_number() OVER (
           PARTITION BY holding_ticker ORDER BY weight_percent DESC NULLS LAST, etf_ticker, row_no
       )::INT AS holder_rank,
       run_date AS snapshot_date, as_of_date, holding_name, shares, value AS market_value, weight_percent,
       total_market_shares, contribution_ratio, days_lag, data_risk, {QUOTE_COLUMNS}
FROM snapshots
JOIN (SELECT run_date, etf_ticker, row_no, value, {QUOTE_COLUMNS} FROM priced_lots) USING (run_date, etf_ticker, row_no)
WHERE run_date = {LATEST_RUN} AND holding_ticker IN ('VZ', 'PFE', 'BBAI', 'ONDS')
"""

THEME_EXPOSURE = f"""
WITH {LOTS}, {RUN_QUOTES}
SELECT holding_ticker, holding_name, coalesce(sum(value), 0) AS total_value,
       string_agg(DISTINCT etf_ticker, ', ' ORDER BY etf_ticker) AS held_by
FROM priced_lots
WHERE run_date = {LATEST_RUN} AND regexp_matches(lower(holding_name), 'nuclear|uranium|quantum|solid state')
GROUP BY ALL
"""

OWNERSHIP_CONCENTRATION = f"""
WITH {LOTS},
stakes AS (
    SELECT run_date, holding_ticker, etf_ticker, size, size / sum(size) OVER security AS stake,
           row_number() OVER (security ORDER BY size DESC, etf_ticker) AS place
    FROM (SELECT *, round(shares, 6) AS size FROM positions)
    WHERE size > 0
    WINDOW security AS (PARTITION BY run_date, holding_ticker)
)
SELECT run_date, holding_ticker, count(*) AS holder_count, sum(size) AS total_shares,
       arg_min(etf_ticker, place) AS top_fund, max(stake) AS top_stake,
       sum(stake) FILTER (place <= 5) AS top5_stake, sum(stake * stake) AS hhi
FROM stakes
GROUP BY ALL
"""

FUND_LIQUIDITY = f"""
WITH {LOTS}, {RUN_QUOTES}
SELECT etf_ticker, count(*) AS position_count, count(price) AS tradable_count, max(shares / volume) AS max_days,
       sum(shares / volume * shares * price) / sum(shares * price) AS weighted_days
FROM positions LEFT JOIN (FROM run_quotes WHERE price > 0 AND volume > 0) USING (run_date, holding_ticker)
WHERE run_date = {LATEST_RUN}
GROUP BY ALL
"""

THEME_WEIGHTS = f"""
WITH {LOTS},
themes(theme) AS (VALUES ('nuclear'), ('uranium'), ('quantum'), ('solid state')),
funds AS (SELECT run_date, etf_ticker, sum(value) AS fund_value FROM positions GROUP BY ALL)
SELECT run_date, etf_ticker, theme, count(DISTINCT holding_ticker) AS security_count,
       coalesce(sum(market_value) FILTER (market_value > 0), 0) AS theme_value,
       theme_value / any_value(fund_value) AS theme_weight
FROM lots JOIN funds USING (run_date, etf_ticker) JOIN themes ON contains(lower(holding_name), theme)
GROUP BY run_date, etf_ticker, theme
"""

THEME_HOLDERS = f"""
WITH {LOTS}, {RUN_QUOTES}
SELECT holding_ticker, holding_name, etf_ticker, sum(shares) AS shares, coalesce(sum(value), 0) AS fund_value
FROM priced_lots
WHERE run_date = {LATEST_RUN} AND regexp_matches(lower(holding_name), 'nuclear|uranium|quantum|solid state')
GROUP BY ALL
"""
