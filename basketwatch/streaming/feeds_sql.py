"""DuckDB reference queries for the expected output of the feed streams after all input is processed."""

from basketwatch.plans.inputs_sql import BARS, QUOTE_COLUMNS

LATEST_QUOTES = f"""
WITH {BARS}
SELECT ticker, quote_date, payload_id, {QUOTE_COLUMNS}
FROM bars
QUALIFY quote_date = max(quote_date) OVER (PARTITION BY ticker)
"""

FETCH_HEALTH = """
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
       to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS period_start,
       count(*) AS requests, count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status BETWEEN 400 AND 599) AS http_errors, count(*) FILTER (status = 429) AS throttled,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM fetch_responses)
GROUP BY 1, 2
"""
