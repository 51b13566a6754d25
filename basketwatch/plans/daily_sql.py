"""DuckDB reference SQL for the totals stored by an uninterrupted snapshot and ledger run."""

from basketwatch.plans.inputs_sql import LOTS

STORED_TOTALS = f"""
WITH {LOTS}
SELECT run_date, count(*) AS snapshot_rows, count(DISTINCT etf_ticker) AS fund_count,
       count(DISTINCT holding_ticker) AS ledger_rows, sum(shares) AS ledger_shares
FROM lots
GROUP BY run_date
"""
