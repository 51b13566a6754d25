"""DuckDB SQL for the data quality checks."""

from basketwatch.plans.downloads_sql import ENTRIES
from basketwatch.plans.inputs_sql import (
    LAST_FILES,
    LOTS,
    RUN_QUOTES,
    SNAPSHOTS,
    strip_whitespace,
)

MISSING_FUNDS = rf"""
WITH {ENTRIES},
labelled AS (
    SELECT job_id, line, coalesce(label, split_part(line, '/', -1)) AS given,
           regexp_extract_all(given, '[A-Z]+') AS runs, list_max([length(run) FOR run IN runs]) AS longest
    FROM entries
),
expected AS (
    SELECT job_id,
           CASE WHEN longest > 0 AND regexp_matches(given, '[ \x{{4e00}}-\x{{9fa5}}]')
                THEN [run FOR run IN runs IF length(run) = longest][1] ELSE given END AS expected_name,
           line
    FROM labelled
)
SELECT * FROM expected WHERE expected_name NOT IN (SELECT etf_ticker FROM fund_holdings)
"""

CONTRIBUTION_CHECKS = f"""
WITH {LOTS}, {SNAPSHOTS}
SELECT run_date, holding_ticker, count(*) AS lot_count, count(*) FILTER (data_risk) AS risky_lots,
       sum(contribution_ratio) AS ratio_sum, abs(ratio_sum - 1) <= 0.0001 AS adds_up
FROM snapshots
GROUP BY run_date, holding_ticker
"""

RUN_SUMMARY = f"""
WITH {LOTS}, {SNAPSHOTS},
runs AS (
    SELECT run_date, count(*) AS input_rows, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM fund_holdings
    GROUP BY run_date
),
changes AS (
    SELECT runs.run_date
    FROM runs JOIN positions ON positions.run_date IN (runs.run_date, previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY runs.run_date, etf_ticker, holding_ticker
    HAVING round(sum(CASE WHEN positions.run_date = previous_date THEN -shares ELSE shares END), 4) <> 0
),
failures AS (
    SELECT run_date FROM snapshots GROUP BY run_date, holding_ticker HAVING abs(sum(contribution_ratio) - 1) > 0.0001
),
summary AS (
    SELECT run_date, input_rows, count(row_no) AS snapshot_rows, input_rows - count(row_no) AS dropped_rows,
           count(DISTINCT etf_ticker) AS funds, count(DISTINCT holding_ticker) AS securities,
           count(*) FILTER (data_risk) AS risky_rows,
           (SELECT count(*) FROM failures WHERE failures.run_date = runs.run_date) AS ratio_failures,
           (SELECT count(*) FROM changes WHERE changes.run_date = runs.run_date) AS position_changes
    FROM runs LEFT JOIN snapshots USING (run_date)
    GROUP BY runs.run_date, input_rows
)
SELECT * FROM summary UNPIVOT (value FOR metric IN (
    input_rows, dropped_rows, snapshot_rows, funds, securities, risky_rows, ratio_failures, position_changes
))
"""

STALE_EXPOSURE = f"""
WITH {LOTS}, {SNAPSHOTS}
SELECT run_date, holding_ticker, sum(shares) AS total_shares, sum(shares) FILTER (days_lag >= 3) AS stale_shares,
       stale_shares / total_shares AS stale_ratio, count(DISTINCT etf_ticker) FILTER (days_lag >= 3) AS stale_funds,
       count(*) FILTER (data_risk) AS risky_lots
FROM snapshots
GROUP BY run_date, holding_ticker
HAVING stale_funds > 0
"""

FRESHNESS_SCORECARD = f"""
WITH {LAST_FILES},
graded AS (
    SELECT etf_ticker, run_date, run_date - [3, 1, 1, 1, 1, 1, 2][isodow(run_date)] AS expected,
           coalesce(['stale', 'fresh', 'anomalous'][sign(file_date - expected) + 2], 'unknown') AS status,
           count(*) FILTER (status <> 'stale') OVER (PARTITION BY etf_ticker ORDER BY run_date) AS breaks
    FROM last_files
),
streaks AS (
    SELECT *, count(*) FILTER (status = 'stale') OVER (PARTITION BY etf_ticker, breaks) AS streak,
           dense_rank() OVER (ORDER BY run_date DESC) AS runs_since
    FROM graded
)
SELECT etf_ticker, count(*) AS runs,
       count(*) FILTER (status = 'fresh') AS fresh_runs, count(*) FILTER (status = 'stale') AS stale_runs,
       count(*) FILTER (status = 'anomalous') AS anomalous_runs, count(*) FILTER (status = 'unknown') AS unknown_runs,
       max(runs_since) - count(*) AS missed_runs, max(streak) AS longest_stale_streak,
       max(run_date) AS last_run_date, arg_max(status, run_date) AS last_status
FROM streaks
GROUP BY etf_ticker
"""

QUOTE_COVERAGE = f"""
WITH {LOTS}, {RUN_QUOTES}
SELECT run_date, etf_ticker, quote_date, count(*) AS lot_count, count(price) AS priced_lots,
       coalesce(sum(market_value) FILTER (price IS NULL AND market_value > 0), 0) AS unpriced_value
FROM priced_lots
GROUP BY ALL
"""

IMPLIED_PRICE_OUTLIERS = f"""
WITH {LOTS},
implied AS (SELECT *, market_value / shares AS implied_price FROM lots WHERE market_value > 0),
consensus AS (
    SELECT run_date, holding_ticker, median(implied_price) AS median_price, count(DISTINCT etf_ticker) AS fund_count
    FROM implied
    GROUP BY ALL
)
SELECT run_date, etf_ticker, row_no, holding_ticker, implied_price, median_price,
       implied_price / median_price AS price_ratio, fund_count
FROM implied JOIN consensus USING (run_date, holding_ticker)
WHERE fund_count >= 3 AND (price_ratio < 0.8 OR price_ratio > 1.25)
"""

WEIGHT_TOTALS = """
SELECT run_date, etf_ticker, count(*) AS row_count, count(*) FILTER (isfinite(weight_percent)) AS weighted_rows,
       round(sum(weight_percent) FILTER (isfinite(weight_percent)), 4) AS weight_total,
       CASE WHEN weight_total IS NULL THEN 'missing' WHEN weight_total BETWEEN 95 AND 105 THEN 'ok'
            WHEN weight_total BETWEEN 0.95 AND 1.05 THEN 'fraction' WHEN weight_total < 95 THEN 'low'
            ELSE 'high' END AS verdict
FROM fund_holdings
GROUP BY run_date, etf_ticker
"""

NAME_MASTER = f"""
WITH {LOTS},
spellings AS (
    SELECT holding_ticker, {strip_whitespace("holding_name")} AS spelling, count(DISTINCT etf_ticker) AS funds
    FROM lots
    WHERE spelling <> ''
    GROUP BY ALL
),
seen AS (SELECT holding_ticker, min(run_date) AS first_seen, max(run_date) AS last_seen FROM lots GROUP BY ALL)
SELECT holding_ticker, first(spelling ORDER BY funds DESC, spelling) AS best_name,
       coalesce(max(funds), 0) AS best_name_funds, count(spelling) AS spelling_count, first_seen, last_seen
FROM seen LEFT JOIN spellings USING (holding_ticker)
GROUP BY ALL
"""
