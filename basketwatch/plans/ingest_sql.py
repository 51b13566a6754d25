"""DuckDB SQL reference queries for the file-level ingest jobs."""

_FILES = r"""
files AS (
    SELECT path, run_date, regexp_extract(lower(path), '\.(csv|xlsx|xls|bin)$', 1) AS ext,
           octet_length(content) AS size_bytes,
           coalesce(nullif(regexp_extract(name, '[A-Z]{2,6}'), ''), split_part(name, '.', 1)) AS etf_ticker, content
    FROM (SELECT *, split_part(path, '/', -1) AS name FROM raw_files)
    WHERE ext <> '' AND NOT contains(lower(path), 'download_log')
)"""

INVENTORY = f"WITH {_FILES} SELECT * EXCLUDE (content) FROM files"

REPUBLISHED_FILES = f"""
WITH {_FILES}
SELECT path, run_date, etf_ticker, first(run_date) OVER copies AS first_run_date,
       first(path) OVER copies AS first_path, (run_date - first_run_date)::INT AS age_days
FROM files
WHERE size_bytes > 0
WINDOW copies AS (PARTITION BY etf_ticker, content ORDER BY run_date, path)
QUALIFY age_days > 0
"""
