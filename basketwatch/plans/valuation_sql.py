"""DuckDB SQL for the valuation jobs."""

from basketwatch.plans.inputs_sql import LAST_FILES, LATEST_RUN, LOTS, RUN_QUOTES
from basketwatch.plans.networks_sql import FAMILIES
from basketwatch.plans.trends_sql import SPLIT_CANDIDATES, STEPS

VALUE_ATTRIBUTION = f"""
WITH {LOTS}, {RUN_QUOTES},
periods AS (
    SELECT *, lag(run_date) OVER (PARTITION BY etf_ticker ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT etf_ticker, run_date FROM lots)
    QUALIFY previous_date IS NOT NULL
),
priced AS (
    SELECT periods.*, newer.holding_ticker, newer.price, older.price AS old_price
    FROM periods
    JOIN run_quotes AS newer ON newer.run_date = periods.run_date
    JOIN run_quotes AS older ON older.run_date = previous_date AND older.holding_ticker = newer.holding_ticker
    WHERE newer.price > 0 AND older.price > 0
),
held AS (
    SELECT priced.*, coalesce(shares, 0) AS today, coalesce(old_shares, 0) AS before, round(today - before, 4) AS change
    FROM priced
    LEFT JOIN positions USING (etf_ticker, holding_ticker, run_date)
    LEFT JOIN (SELECT etf_ticker, holding_ticker, run_date AS previous_date, shares AS old_shares FROM positions)
        USING (etf_ticker, holding_ticker, previous_date)
)
SELECT etf_ticker, run_date, previous_date,
       coalesce(sum(before * old_price), 0) AS start_value, coalesce(sum(before * price), 0) AS repriced_value,
       coalesce(sum(greatest(change, 0) * price), 0) AS bought_value,
       coalesce(sum(greatest(-change, 0) * price), 0) AS sold_value, coalesce(sum(today * price), 0) AS end_value
FROM periods LEFT JOIN held USING (etf_ticker, run_date, previous_date)
GROUP BY ALL
"""

PRICE_RISK = f"""
WITH {LOTS}, {STEPS},
moves AS (
    SELECT record_date, holding_ticker, price / old_price - 1 AS price_return
    FROM steps ANTI JOIN ({SPLIT_CANDIDATES}) USING (record_date, holding_ticker)
    WHERE price_return IS NOT NULL
),
weights AS (
    SELECT etf_ticker, holding_ticker, value / sum(value) OVER (PARTITION BY etf_ticker) AS weight
    FROM positions
    WHERE run_date = {LATEST_RUN} AND value > 0
),
outcomes AS (
    SELECT etf_ticker, record_date, coalesce(sum(weight) FILTER (price_return IS NOT NULL), 0) AS covered,
           coalesce(sum(weight * price_return), 0) AS fund_return
    FROM (SELECT *, unnest((SELECT list(DISTINCT record_date) FROM moves)) AS record_date FROM weights)
    LEFT JOIN moves USING (record_date, holding_ticker)
    GROUP BY ALL
)
SELECT etf_ticker, avg(covered) AS covered_weight, stddev_samp(fund_return) AS volatility,
       min(fund_return) AS worst_return, quantile_cont(fund_return, 0.05) AS tail_return
FROM outcomes
GROUP BY ALL
HAVING count(*) >= 2
"""

TRACKING_DIFFERENCES = f"""
WITH returns AS (
    SELECT etf_ticker, run_date, previous_date, family_id, count(*) OVER period AS member_count,
           repriced_value / start_value - 1 AS own, avg(repriced_value / start_value - 1) OVER period AS mean
    FROM ({VALUE_ATTRIBUTION}) JOIN ({FAMILIES}) USING (etf_ticker)
    WHERE start_value > 0
    WINDOW period AS (PARTITION BY family_id, run_date, previous_date)
)
SELECT * EXCLUDE (own, mean), round(own, 9) AS fund_return, round(mean, 9) AS family_return,
       round(own - mean, 9) AS tracking_difference,
       round(sum(own - mean) OVER (PARTITION BY etf_ticker ORDER BY run_date), 9) AS cumulative_difference
FROM returns
"""

IMPLIED_DATES = f"""
WITH {LOTS}, {LAST_FILES},
closes AS (SELECT DISTINCT quote_date, ticker, price FROM daily_quotes WHERE isfinite(price) AND price > 0),
qualifying AS (
    SELECT run_date, etf_ticker, quote_date AS price_date, count(*) AS compared_lots,
           count(*) FILTER (round(market_value / shares / price, 6) BETWEEN 0.999 AND 1.001) AS matched_lots
    FROM lots JOIN closes ON ticker = holding_ticker AND quote_date <= run_date
    WHERE market_value > 0
    GROUP BY ALL
    HAVING 2 * matched_lots > compared_lots
)
SELECT run_date, etf_ticker, file_date AS as_of_date, price_date, compared_lots, matched_lots,
       CASE WHEN price_date IS NULL THEN 'undetermined' WHEN file_date IS NULL THEN 'recovered'
            WHEN price_date = file_date THEN 'confirmed' ELSE 'differs' END AS verdict
FROM (SELECT DISTINCT run_date, etf_ticker FROM lots)
LEFT JOIN last_files USING (run_date, etf_ticker)
LEFT JOIN qualifying USING (run_date, etf_ticker)
QUALIFY row_number() OVER (
    PARTITION BY run_date, etf_ticker ORDER BY matched_lots DESC, price_date = file_date DESC, price_date DESC
) = 1
"""

COST_BASIS = f"""
WITH RECURSIVE
held AS (
    SELECT record_date, holding_ticker, total_market_shares, price,
           CASE WHEN isfinite(vwap) AND vwap > 0 THEN vwap ELSE price END AS trade_price,
           row_number() OVER history AS step, lag(total_market_shares) OVER history AS old_shares
    FROM share_ledger
    WHERE isfinite(total_market_shares) AND total_market_shares > 0 AND isfinite(price) AND price > 0
    WINDOW history AS (PARTITION BY holding_ticker ORDER BY record_date)
),
trades AS MATERIALIZED (
    SELECT held.*,
           CASE kind WHEN 'split' THEN floor(2 * share_ratio + 0.5) / 2
                     WHEN 'reverse_split' THEN 1 / floor(old_shares / total_market_shares + 0.5) ELSE 1 END AS factor,
           old_shares * factor AS before, round(total_market_shares - before, 4) AS change
    FROM held LEFT JOIN ({SPLIT_CANDIDATES}) USING (record_date, holding_ticker)
),
costs (holding_ticker, step, average_cost) AS (
    SELECT holding_ticker, step, trade_price FROM trades WHERE step = 1
    UNION ALL
    SELECT trades.holding_ticker, trades.step,
           CASE WHEN change > 0 THEN (average_cost / factor * before + trade_price * change) / (before + change)
                ELSE average_cost / factor END
    FROM costs JOIN trades ON trades.holding_ticker = costs.holding_ticker AND trades.step = costs.step + 1
)
SELECT record_date, holding_ticker, total_market_shares, trade_price, average_cost,
       price / average_cost AS price_to_cost, sum(greatest(-change, 0) * trade_price) OVER so_far AS sale_proceeds,
       sum(greatest(-change, 0) * average_cost) OVER so_far AS sold_cost
FROM trades JOIN costs USING (holding_ticker, step)
WINDOW so_far AS (PARTITION BY holding_ticker ORDER BY step)
"""
