"""DuckDB SQL for the trading reports."""

from basketwatch.plans.inputs_sql import (
    LATEST_RUN,
    LOTS,
    PREVIOUS_RUN,
    RUN_QUOTES,
    finite_columns,
    flow_signal,
)

_COMPARED = f"""
compared AS (
    SELECT etf_ticker, holding_ticker, coalesce(today.shares, 0) AS shares_today,
           coalesce(earlier.shares, 0) AS shares_prev, round(shares_today - shares_prev, 4) AS delta_shares
    FROM (FROM positions WHERE run_date = {LATEST_RUN}) AS today
    FULL JOIN (FROM positions WHERE run_date = {PREVIOUS_RUN}) AS earlier USING (etf_ticker, holding_ticker)
    WHERE {PREVIOUS_RUN} IS NOT NULL
)"""

POSITION_DELTAS = f"""
WITH {LOTS}, {RUN_QUOTES}, {_COMPARED}
SELECT *, delta_shares * coalesce(price, 0) + 0 AS market_value_delta
FROM compared
LEFT JOIN (SELECT DISTINCT holding_ticker, price FROM priced_lots WHERE run_date = {LATEST_RUN}) USING (holding_ticker)
WHERE delta_shares <> 0
"""

LARGEST_MOVERS = f"""
WITH {LOTS}, {_COMPARED}
SELECT holding_ticker, row_number() OVER (security ORDER BY abs(delta_shares) DESC, etf_ticker)::INT AS rank,
       etf_ticker, delta_shares, round(sum(delta_shares) OVER security, 4) AS net_shares,
       abs(delta_shares) / sum(abs(delta_shares)) OVER security AS gross_ratio
FROM compared
WHERE delta_shares <> 0
WINDOW security AS (PARTITION BY holding_ticker)
QUALIFY rank <= 3
"""

ACTIVE_TRADES = f"""
WITH {LOTS}, {_COMPARED},
flows AS (
    SELECT etf_ticker, median(shares_today / shares_prev) AS flow_factor
    FROM compared
    WHERE shares_today > 0 AND shares_prev > 0
    GROUP BY ALL
)
SELECT etf_ticker, holding_ticker, shares_prev, shares_today, flow_factor,
       shares_today - shares_prev * flow_factor AS active_shares
FROM compared JOIN flows USING (etf_ticker)
WHERE round(abs(active_shares), 4) > greatest(1, round(shares_prev * flow_factor / 100, 4))
"""

FUND_TURNOVER = f"""
WITH {LOTS},
weighted AS (SELECT *, value / sum(value) OVER (PARTITION BY run_date, etf_ticker) AS weight FROM positions),
periods AS (
    SELECT *, lag(run_date) OVER (PARTITION BY etf_ticker ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT etf_ticker, run_date FROM lots)
    QUALIFY previous_date IS NOT NULL
),
newer AS (FROM periods JOIN weighted USING (etf_ticker, run_date)),
older AS (
    FROM periods JOIN (SELECT * RENAME (run_date AS previous_date) FROM weighted) USING (etf_ticker, previous_date)
)
SELECT etf_ticker, run_date, previous_date,
       count(*) FILTER (older.shares IS NULL) AS entered,
       count(*) FILTER (newer.shares IS NULL) AS exited,
       count(*) FILTER (round(newer.shares - older.shares, 4) > 0) AS increased,
       count(*) FILTER (round(newer.shares - older.shares, 4) < 0) AS decreased,
       count(*) FILTER (round(newer.shares - older.shares, 4) = 0) AS unchanged,
       CASE WHEN sum(newer.weight) + sum(older.weight) IS NOT NULL
            THEN round(sum(abs(coalesce(newer.weight, 0) - coalesce(older.weight, 0))) / 2, 6) END AS turnover
FROM newer FULL JOIN older USING (etf_ticker, run_date, previous_date, holding_ticker)
GROUP BY etf_ticker, run_date, previous_date
"""

_LINES = f"SELECT run_date, etf_ticker, holding_ticker, row_no, {finite_columns('shares, market_value')} FROM fund_holdings"

_SIGNALS_OF_LINES = f"""
implied AS (SELECT *, CASE WHEN shares > 0 THEN market_value / shares ELSE 0 END AS price FROM lines)
SELECT etf_ticker, t1.row_no AS row_no_t1, t.row_no AS row_no_t, holding_ticker,
       t1.shares AS shares_t1, t1.price AS implied_price_t1, t.shares AS shares_t, t.price AS implied_price_t,
       t.shares - t1.shares AS delta_shares,
       CASE WHEN t1.price > 0 THEN (t.price - t1.price) / t1.price ELSE 0 END AS delta_price_pct,
       {flow_signal("delta_shares", "delta_price_pct")} AS flow_signal
FROM implied AS t1 JOIN implied AS t USING (etf_ticker, holding_ticker)
WHERE t1.run_date = {PREVIOUS_RUN} AND t.run_date = {LATEST_RUN} AND delta_shares IS DISTINCT FROM 0
"""

FLOW_SIGNALS = f"WITH lines AS ({_LINES}), {_SIGNALS_OF_LINES}"

POSITION_FLOW_SIGNALS = f"""
SELECT * EXCLUDE (row_no_t1, row_no_t) FROM (
    WITH lines AS (
        SELECT run_date, etf_ticker, holding_ticker, min(row_no) AS row_no,
               round(sum(shares), 6) AS shares, sum(market_value) AS market_value
        FROM ({_LINES})
        GROUP BY ALL
    ), {_SIGNALS_OF_LINES}
)
"""

STOCK_FLOWS = f"""
SELECT holding_ticker, round(coalesce(sum(delta_shares), 0), 4) AS total_net_shares,
       count(DISTINCT etf_ticker) AS etf_count_changed, round(avg(delta_price_pct), 9) AS avg_price_change_pct
FROM ({FLOW_SIGNALS})
GROUP BY ALL
"""
