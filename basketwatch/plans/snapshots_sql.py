"""DuckDB SQL for the snapshot jobs."""

from basketwatch.plans.inputs_sql import (
    BARS,
    LATEST_RUN,
    LOTS,
    QUOTE_COLUMNS,
    RUN_QUOTES,
    SNAPSHOTS,
    finite_columns,
)
from basketwatch.rules import EXAMPLE_HOLDING_DAY

SCORED_SNAPSHOTS = f"""
WITH {LOTS}, {SNAPSHOTS}
SELECT run_date AS snapshot_date, * EXCLUDE (run_date) FROM snapshots
"""

PRICED_LATEST_SNAPSHOT = f"""
WITH {LOTS}, {BARS},
latest AS (
    SELECT *, (SELECT max(quote_date) FROM bars WHERE quote_date BETWEEN run_date - 4 AND run_date) AS quote_date
    FROM lots
    WHERE run_date = {LATEST_RUN}
)
SELECT etf_ticker, row_no, run_date AS snapshot_date, holding_ticker, holding_name, shares,
       CASE WHEN latest.quote_date IS NULL THEN market_value ELSE shares * price END AS market_value,
       weight_percent, latest.quote_date, {QUOTE_COLUMNS}
FROM latest LEFT JOIN bars ON bars.quote_date = latest.quote_date AND ticker = holding_ticker
"""

PAYLOAD_QUOTES = f"WITH {BARS} SELECT quote_date, ticker, {QUOTE_COLUMNS} FROM bars"

LOTS_AFTER_RERUN = f"""
WITH {LOTS}
SELECT run_date AS snapshot_date, etf_ticker, count(*) AS lot_count, sum(shares) AS total_shares,
       run_date = max(run_date) OVER () AS is_latest
FROM lots
WHERE epoch(loaded_at) < epoch(run_date + 1) OR run_date = {LATEST_RUN}
GROUP BY run_date, etf_ticker
"""

CURRENT_FUND_ROWS = f"""
SELECT etf_ticker, row_no, run_date, holding_ticker, holding_name,
       {finite_columns("shares, market_value, weight_percent")}, run_date < {LATEST_RUN} AS carried_over
FROM fund_holdings
QUALIFY run_date = max(run_date) OVER (PARTITION BY etf_ticker)
"""

POSITION_VERSIONS = f"""
WITH {LOTS},
every_day AS (
    SELECT etf_ticker, holding_ticker, run_date, round(shares, 4) AS shares
    FROM (SELECT DISTINCT etf_ticker, run_date FROM lots)
    JOIN (SELECT DISTINCT etf_ticker, holding_ticker FROM lots) USING (etf_ticker)
    LEFT JOIN positions USING (etf_ticker, holding_ticker, run_date)
),
changes AS (
    SELECT * FROM every_day
    QUALIFY shares IS DISTINCT FROM lag(shares) OVER (PARTITION BY etf_ticker, holding_ticker ORDER BY run_date)
)
SELECT etf_ticker, holding_ticker, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY etf_ticker, holding_ticker ORDER BY run_date) AS valid_to,
       shares, valid_to IS NULL AS is_current
FROM changes
QUALIFY shares IS NOT NULL
"""

POSITIONS_ON_DAY = f"""
WITH {LOTS},
last_runs AS (
    SELECT etf_ticker, DATE '{EXAMPLE_HOLDING_DAY}' AS held_on, max(run_date) AS snapshot_date
    FROM lots
    WHERE run_date <= held_on
    GROUP BY ALL
)
SELECT etf_ticker, holding_ticker, held_on, snapshot_date, shares, valid_from, valid_to
FROM ({POSITION_VERSIONS}) JOIN last_runs USING (etf_ticker)
WHERE valid_from <= held_on AND (is_current OR valid_to > held_on)
"""

POSITIONS = f"WITH {LOTS} SELECT * RENAME (value AS reported_value) FROM positions"

QUOTE_DAYS = f"WITH {LOTS}, {RUN_QUOTES} SELECT *, (run_date - quote_date)::INT AS days_back FROM quote_days"
