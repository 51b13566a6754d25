"""DuckDB SQL for fund overlap and nesting, using brute-force pairwise comparison."""

from basketwatch.plans.inputs_sql import LATEST_RUN, LOTS

_MEMBERS = f"members AS (SELECT etf_ticker, holding_ticker FROM positions WHERE run_date = {LATEST_RUN})"

_PAIRS = """
sized AS (SELECT *, count(*) OVER (PARTITION BY etf_ticker) AS size FROM members),
pairs AS (
    SELECT a.etf_ticker AS fund_a, b.etf_ticker AS fund_b, a.size AS size_a, b.size AS size_b,
           count(*) AS shared_count, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b ON a.holding_ticker = b.holding_ticker AND a.etf_ticker < b.etf_ticker
    GROUP BY 1, 2, 3, 4
)"""

OVERLAP_PAIRS = (
    f"WITH {LOTS}, {_MEMBERS}, {_PAIRS} SELECT * FROM pairs WHERE jaccard >= 0.7"
)

HALF_SHARING_PAIRS = f"""
WITH {LOTS}, {_MEMBERS}, {_PAIRS}
SELECT fund_a, fund_b, jaccard AS similarity_estimate FROM pairs WHERE jaccard >= 0.5
"""

FAMILIES = f"""
WITH RECURSIVE {LOTS}, {_MEMBERS}, {_PAIRS},
links AS (SELECT unnest([fund_a, fund_b]) AS fund, unnest([fund_b, fund_a]) AS other FROM pairs WHERE jaccard >= 0.7),
relatives(etf_ticker, fund) AS (
    SELECT etf_ticker, etf_ticker FROM members
    UNION
    SELECT etf_ticker, other FROM relatives JOIN links USING (fund)
)
SELECT etf_ticker, min(fund) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.fund = etf_ticker) AS link_count
FROM relatives
GROUP BY etf_ticker
"""

NESTING = f"""
WITH RECURSIVE {LOTS}, {_MEMBERS},
holds AS (FROM members WHERE holding_ticker IN (SELECT etf_ticker FROM members)),
chains(etf_ticker, held_fund, depth) AS (
    SELECT etf_ticker, holding_ticker, 1 FROM holds
    UNION
    SELECT chains.etf_ticker, holding_ticker, depth + 1
    FROM chains JOIN holds ON holds.etf_ticker = held_fund
    WHERE depth < (SELECT count(DISTINCT etf_ticker) FROM holds)
),
shortest AS (SELECT etf_ticker, held_fund, min(depth) AS depth FROM chains GROUP BY ALL)
SELECT *, EXISTS (
    FROM shortest AS back WHERE back.etf_ticker = shortest.held_fund AND back.held_fund = shortest.etf_ticker
) AS is_circular
FROM shortest
"""
