"""DuckDB SQL reference queries for the ledger jobs."""

from basketwatch.plans.inputs_sql import (
    LAST_FILES,
    LATEST_RUN,
    LEDGER_DAYS,
    LOTS,
    QUOTE_COLUMNS,
    RUN_QUOTES,
    finite_columns,
    strip_whitespace,
)
from basketwatch.plans.trends_sql import SPLIT_CANDIDATES

DAILY_TOTALS = f"""
WITH {LOTS}, {RUN_QUOTES}
SELECT run_date AS record_date, holding_ticker, sum(shares) AS total_market_shares, count(*) AS lot_count, {QUOTE_COLUMNS}
FROM priced_lots
GROUP BY ALL
"""

_FINITE_LEDGER = f"SELECT record_date, holding_ticker, {finite_columns('total_market_shares, ' + QUOTE_COLUMNS)} FROM share_ledger"

_UPSERT_BATCH = f"""
SELECT * EXCLUDE (lot_count) FROM batch
UNION ALL
SELECT * FROM ({_FINITE_LEDGER}) ANTI JOIN batch USING (record_date, holding_ticker)
"""

LEDGER_WITH_LATEST_RUN = f"WITH batch AS (FROM ({DAILY_TOTALS}) WHERE record_date = {LATEST_RUN}) {_UPSERT_BATCH}"

LEDGER_WITH_ALL_RUNS = f"WITH batch AS ({DAILY_TOTALS}) {_UPSERT_BATCH}"

LEDGER_DISCREPANCIES = f"""
WITH {LOTS},
totals AS (SELECT run_date AS record_date, holding_ticker, sum(shares) AS snapshot_shares FROM lots GROUP BY ALL)
SELECT record_date, holding_ticker,
       CASE WHEN total_market_shares IS NULL THEN 'missing'
            WHEN snapshot_shares IS NULL THEN 'leftover'
            WHEN NOT isfinite(total_market_shares)
              OR abs(total_market_shares - snapshot_shares) > greatest(0.0001, snapshot_shares / 1e9) THEN 'different'
       END AS problem,
       snapshot_shares, total_market_shares AS ledger_shares
FROM totals FULL JOIN share_ledger USING (record_date, holding_ticker)
WHERE problem IS NOT NULL AND record_date IN (SELECT run_date FROM fund_holdings)
"""

_CHANGES = f"""{LEDGER_DAYS},
figures AS ({_FINITE_LEDGER}),
pairs AS (
    SELECT record_date, previous_date, holding_ticker, upper({strip_whitespace("holding_ticker")}) AS normal_ticker,
           coalesce(t0.total_market_shares, 0) AS shares_t0, coalesce(t1.total_market_shares, 0) AS shares_t1,
           coalesce(t0.price, 0) AS price, coalesce(t1.price, 0) AS price_t1, coalesce(t0.vwap, 0) AS vwap,
           coalesce(t0.volume, 0) AS volume, coalesce(t1.volume, 0) AS volume_t1
    FROM (FROM ledger_days JOIN figures USING (record_date)) AS t0
    FULL JOIN (
        FROM ledger_days JOIN (SELECT * RENAME (record_date AS previous_date) FROM figures) USING (previous_date)
    ) AS t1 USING (record_date, previous_date, holding_ticker)
),
changes AS (
    SELECT *, shares_t0 - shares_t1 AS shares_change,
           CASE WHEN shares_t1 > 0 THEN shares_change / shares_t1 ELSE 1 END AS change_pct,
           CASE WHEN price_t1 > 0 THEN (price - price_t1) / price_t1 ELSE 0 END AS price_change_pct,
           CASE WHEN volume_t1 > 0 THEN (volume - volume_t1) / volume_t1 ELSE 0 END AS volume_change_pct
    FROM pairs
    WHERE previous_date IS NOT NULL AND shares_t0 <> shares_t1
      AND normal_ticker NOT IN (SELECT code FROM currency_codes) AND normal_ticker NOT LIKE '%CASH%'
),
latest_changes AS (FROM changes WHERE record_date = (SELECT max(record_date) FROM share_ledger))"""

MARKET_CHANGES = f"""
WITH {_CHANGES}
SELECT normal_ticker AS holding_ticker, shares_change, change_pct, price, price_change_pct,
       vwap, volume, volume_change_pct, shares_t0, shares_t1
FROM latest_changes
"""

TOP_NET_BUYS = f"""
WITH {_CHANGES}
SELECT row_number() OVER (ORDER BY shares_change DESC, normal_ticker, latest_changes.holding_ticker)::INT AS rank,
       normal_ticker AS holding_ticker, shares_change, printf('%.4f%%', change_pct * 100) AS change_text, price,
       printf('%.2f%%', price_change_pct * 100) AS price_change_text,
       printf('%.2f%%', volume_change_pct * 100) AS volume_change_text
FROM latest_changes
QUALIFY rank <= 5
"""

MARKET_CHANGE_HISTORY = f"""
WITH {_CHANGES}
SELECT record_date, holding_ticker, previous_date, shares_change, change_pct, price_change_pct, volume_change_pct
FROM changes
"""

SPLIT_ADJUSTED_CHANGES = f"""
WITH {_CHANGES},
splits AS ({SPLIT_CANDIDATES}),
adjusted AS (
    SELECT changes.*,
           CASE kind WHEN 'split' THEN floor(2 * share_ratio + 0.5) / 2 ELSE 1 / floor(shares_t1 / shares_t0 + 0.5) END
               AS factor,
           shares_t1 * factor AS old_shares, price_t1 / factor AS old_price, volume_t1 * factor AS old_volume
    FROM changes JOIN splits USING (record_date, holding_ticker)
)
SELECT record_date, holding_ticker, previous_date, 1::DOUBLE AS split_factor,
       shares_change, change_pct, price_change_pct, volume_change_pct
FROM changes ANTI JOIN splits USING (record_date, holding_ticker)
UNION ALL
SELECT record_date, holding_ticker, previous_date, factor, round(shares_t0 - old_shares, 4),
       round((shares_t0 - old_shares) / old_shares, 9), round((price - old_price) / old_price, 9),
       CASE WHEN old_volume > 0 THEN round((volume - old_volume) / old_volume, 9) ELSE 0 END
FROM adjusted
WHERE round(shares_t0 - old_shares, 4) <> 0
"""

RESTATED_TOTALS = f"""
WITH {LOTS}, {LAST_FILES},
runs AS (
    SELECT DISTINCT run_date, run_date - CASE isodow(run_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS due
    FROM fund_holdings
),
deliveries AS (
    SELECT DISTINCT etf_ticker, run_date, CASE WHEN file_date <= run_date THEN file_date ELSE due END AS described
    FROM lots JOIN runs USING (run_date) LEFT JOIN last_files USING (run_date, etf_ticker)
),
counted AS (
    FROM deliveries JOIN (SELECT DISTINCT due AS holdings_date FROM runs) ON described <= holdings_date
    QUALIFY row_number() OVER (PARTITION BY etf_ticker, holdings_date ORDER BY described DESC, run_date DESC) = 1
)
SELECT holdings_date, holding_ticker, sum(shares) AS total_market_shares, count(DISTINCT etf_ticker) AS fund_count,
       coalesce(sum(shares) FILTER (described < holdings_date), 0) AS carried_shares
FROM lots JOIN counted USING (etf_ticker, run_date)
GROUP BY ALL
"""
