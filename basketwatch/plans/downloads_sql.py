"""DuckDB SQL reference queries for the manifest jobs on the default run date."""

from basketwatch.plans.inputs_sql import strip_whitespace

ENTRIES = rf"""
entries AS (
    SELECT job_id, line, regexp_extract(line, '^https?://[^\pZ\t-\r\x85]+') AS original_url,
           nullif(regexp_extract(line, '(?s)[\pZ\t-\r\x85]+(.*)', 1), '') AS label
    FROM (SELECT job_id, {strip_whitespace("line")} AS line FROM manifest_lines)
    WHERE line <> '' AND line NOT LIKE '#%'
)"""

MALFORMED_LINES = (
    f"WITH {ENTRIES} SELECT job_id, line FROM entries WHERE original_url = ''"
)

JOBS = rf"""
WITH {ENTRIES},
named AS (
    SELECT job_id, original_url, regexp_replace(original_url, '202\d{{5}}', '20260408', 'g') AS url,
           coalesce(label, regexp_extract(url, '^https?://[^?#]*/([^?#]*)', 1)) AS given,
           regexp_replace(regexp_replace(given, '[\x00-\x1f<>:"/|?*]+', '_', 'g'), '[\pZ\x85]+', ' ', 'g') AS plain,
           trim(rtrim(trim(plain), '.')[:120]) AS short
    FROM entries
    WHERE original_url <> ''
)
SELECT job_id, original_url, url,
       CASE WHEN short = '' THEN 'holdings'
            WHEN regexp_full_match(upper(short), 'CON|PRN|AUX|NUL|(COM|LPT)[1-9]') THEN short || '_ETF'
            ELSE short END AS name
FROM named
"""

ATTEMPTS = rf"""
WITH {ENTRIES},
attempts AS (
    SELECT job_id, original_url, unnest([0, 1, 2, 3]) AS attempt,
           unnest(['2026-04-08', '2026-04-07', '2026-04-06', '2026-04-03']::DATE[]) AS weekday
    FROM entries
    WHERE original_url <> ''
)
SELECT job_id, attempt, CASE WHEN regexp_matches(original_url, '202\d{{5}}') THEN weekday END AS target_date,
       regexp_replace(original_url, '202\d{{5}}', strftime(weekday, '%Y%m%d'), 'g') AS url
FROM attempts
"""
