"""DuckDB SQL for the time series analyses of the share ledger."""

from basketwatch.plans.inputs_sql import LEDGER_DAYS, finite_columns, flow_signal

STEPS = f"""{LEDGER_DAYS},
held AS (
    SELECT record_date, previous_date, day_no, holding_ticker, total_market_shares AS shares,
           CASE WHEN isfinite(price) AND price > 0 THEN price END AS price
    FROM share_ledger JOIN ledger_days USING (record_date)
    WHERE isfinite(total_market_shares) AND total_market_shares > 0
),
steps AS (
    SELECT later.*, earlier.shares AS old_shares, earlier.price AS old_price
    FROM held AS later
    JOIN held AS earlier ON earlier.holding_ticker = later.holding_ticker AND earlier.day_no = later.day_no - 1
)"""

ROLLING_TRENDS = f"""
WITH {LEDGER_DAYS},
figures AS (
    SELECT record_date, day_no, holding_ticker, {finite_columns("total_market_shares, price, volume")}
    FROM share_ledger JOIN ledger_days USING (record_date)
),
histories AS (
    SELECT today.record_date, holding_ticker, today.day_no - past.day_no < 5 AS in_span,
           past.total_market_shares AS shares, past.price, past.volume
    FROM figures AS today JOIN figures AS past USING (holding_ticker)
    WHERE past.day_no <= today.day_no
)
SELECT record_date, holding_ticker, (count(*) FILTER (in_span))::INT AS days_present,
       avg(shares) FILTER (in_span) AS avg_shares, avg(volume) FILTER (in_span) AS avg_volume,
       sum(price * volume) FILTER (in_span AND price > 0 AND volume > 0)
           / sum(volume) FILTER (in_span AND price > 0 AND volume > 0) AS weighted_price,
       max(shares) AS peak_shares
FROM histories
GROUP BY ALL
"""

ACCUMULATION_STREAKS = f"""
WITH {STEPS},
moves AS (
    SELECT *, CASE WHEN shares > old_shares THEN 'buy' ELSE 'sell' END AS direction,
           day_no - row_number() OVER (PARTITION BY holding_ticker, direction ORDER BY day_no) AS streak
    FROM steps
    WHERE shares <> old_shares
)
SELECT holding_ticker, min(previous_date) AS start_date, max(record_date) AS end_date, direction,
       count(*)::INT AS step_count, arg_max(shares, day_no) - arg_min(old_shares, day_no) AS shares_change,
       max(record_date) = (SELECT max(record_date) FROM share_ledger) AS is_open
FROM moves
GROUP BY holding_ticker, direction, streak
HAVING count(*) >= 3
"""

FORWARD_RETURNS = f"""
WITH {STEPS}
SELECT step.record_date,
       {flow_signal("step.shares - step.old_shares", "step.price - step.old_price")} AS flow_signal,
       count(*) AS cases, round(avg(next.price / step.price - 1), 9) AS avg_forward_return,
       avg((next.price / step.price - 1 > 0)::INT) AS rise_rate
FROM steps AS step JOIN steps AS next ON next.holding_ticker = step.holding_ticker AND next.day_no = step.day_no + 1
WHERE step.shares <> step.old_shares AND step.old_price + step.price + next.price IS NOT NULL
GROUP BY 1, 2
"""

SPLIT_CANDIDATES = f"""
WITH {STEPS}
SELECT record_date, holding_ticker, previous_date,
       CASE WHEN shares > old_shares THEN 'split' ELSE 'reverse_split' END AS kind,
       shares / old_shares AS share_ratio, price / old_price AS price_ratio, share_ratio * price_ratio AS value_ratio
FROM steps
WHERE (share_ratio >= 1.5 OR share_ratio <= 0.6) AND value_ratio BETWEEN 0.85 AND 1.15
"""

UNUSUAL_FLOWS = f"""
WITH {STEPS},
centred AS (
    SELECT record_date, holding_ticker, ln(shares / old_shares) AS log_change,
           log_change - median(log_change) OVER (PARTITION BY holding_ticker) AS deviation
    FROM steps
    QUALIFY count(*) OVER (PARTITION BY holding_ticker) >= 10
)
SELECT record_date, holding_ticker, log_change,
       median(abs(deviation)) OVER (PARTITION BY holding_ticker) AS spread, deviation / spread AS score
FROM centred
QUALIFY spread >= 0.000001 AND abs(score) > 10
"""
