"""DuckDB reference queries for the expected output of the holdings streams after all input is processed."""

from basketwatch.plans.inputs_sql import LOTS
from basketwatch.plans.ledger_sql import DAILY_TOTALS

LIVE_TOTALS = DAILY_TOTALS

LATEST_TRADES = f"""
WITH {LOTS},
fund_dates AS (SELECT etf_ticker, list(DISTINCT run_date ORDER BY run_date DESC) AS dates FROM lots GROUP BY ALL)
SELECT etf_ticker, holding_ticker, dates[1] AS run_date, dates[2] AS previous_date,
       coalesce(sum(shares) FILTER (lots.run_date = dates[1]), 0) AS shares_today,
       coalesce(sum(shares) FILTER (lots.run_date = dates[2]), 0) AS shares_prev,
       round(shares_today - shares_prev, 4) AS delta_shares
FROM lots JOIN fund_dates USING (etf_ticker)
WHERE len(dates) > 1
GROUP BY etf_ticker, holding_ticker, dates
HAVING delta_shares <> 0
"""
