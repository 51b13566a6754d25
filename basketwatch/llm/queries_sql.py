"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _ngrams_sql(n: int) -> str:
    """Build the SQL expression for word n-grams. A text with fewer than ``n`` words yields one shorter n-gram."""
    offsets = f"generate_series(0, greatest(len(words) - {n}, 0))"
    return f"[array_to_string(words[skipped + 1:skipped + {n}], ' ') FOR skipped IN {offsets}]"


NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, unnest({_ngrams_sql(5)}) AS shingle FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS linked
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, linked FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, size AS n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY sizes.doc_id, size
"""

CONTAMINATION = f"""
WITH
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS size, unnest({_ngrams_sql(10)}) AS run
    FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM places
),
runs AS (
    SELECT doc_id, place, array_to_string(ten[:size], ' ') AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM ahead)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list(DISTINCT item_id ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM runs JOIN windows USING (run))
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAREST_VECTORS = """
WITH
vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

WORD_OCCURRENCES = rf"SELECT doc_id, unnest(regexp_extract_all({_LOWER_CASE}, '[a-z\xC0-\xFF]+')) AS word FROM documents"

# Expects a ``runs`` table with one row per occurrence of a ``word``.
VARIANTS_FROM_OCCURRENCES = """
WITH RECURSIVE
words AS (SELECT word, count(*) AS n FROM runs WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
cuts AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
shortened AS (SELECT cuts.word, rest FROM cuts JOIN words ON words.word = rest),
near (word, other) AS (
    SELECT one.word, other.word FROM cuts AS one JOIN cuts AS other USING (place, rest) WHERE one.word <> other.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON words.word = other
    GROUP BY near.word
),
forms AS (
    SELECT word, if(best_n >= 10 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
roots (word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON roots.word = form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

SPELLING_VARIANTS = (
    f"WITH runs AS ({WORD_OCCURRENCES}) FROM ({VARIANTS_FROM_OCCURRENCES})"
)

# Expects a ``turns`` table. Uses dynamic programming, not search: each row keeps the cheapest path ending in each role.
REPAIRS_FROM_TURNS = r"""
WITH RECURSIVE
ordered AS (
    SELECT conv_id, turn, role, text, coalesce(left(role, 1), '') AS initial,
           right(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g'), 1) AS ending,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS nth
    FROM turns
),
judged AS (
    SELECT *, lag(initial) OVER (PARTITION BY conv_id ORDER BY nth) || initial NOT IN ('su', 'ua', 'au') AS is_illegal,
           CASE WHEN ending = '' THEN 'blank'
                WHEN nth > min(nth) OVER (PARTITION BY conv_id, role, text) THEN 'duplicate'
                WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' ELSE 'none' END AS fault
    FROM ordered
),
faults AS (
    SELECT conv_id, count(*) AS nth, coalesce(max(turn)::BIGINT - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps,
           count(*) FILTER (fault = 'blank') AS blank, count(*) FILTER (fault = 'duplicate') AS duplicate,
           count(*) FILTER (fault = 'truncated') AS truncated, count(*) FILTER (is_illegal) AS illegal
    FROM judged
    GROUP BY conv_id
),
grammar (latest, due, lacking) AS (
    VALUES ('', 'user', []), ('system', 'user', ['user', 'assistant']),
           ('user', 'assistant', ['assistant']), ('assistant', 'user', [])
),
moves (latest, inserted, taken) AS (
    SELECT '', NULL::VARCHAR, 'system'
    UNION ALL SELECT latest, NULL, due FROM grammar
    UNION ALL SELECT one.latest, one.due, two.due FROM grammar AS one JOIN grammar AS two ON two.latest = one.due
),
steps (conv_id, nth, latest, reached, price, edits, added) AS (
    SELECT conv_id, nth, latest, latest, 2, 'D', '' FROM judged, grammar
    UNION ALL
    SELECT conv_id, nth, latest, taken, if(inserted IS NULL, 0, 5) + if(fits, 0, 1) + if(fault = 'truncated', 5, 0),
           if(inserted IS NULL, '', 'I') || if(fits, 'K', 'R'),
           concat(chr(10) || inserted || ':', chr(10), if(fits, role, taken), ':', text)
    FROM (SELECT *, initial = left(taken, 1) AS fits FROM judged, moves)
    WHERE fault IN ('none', 'truncated') AND (fits OR taken <> 'system')
),
ways (conv_id, nth, latest, cost, audit, lines) AS (
    SELECT conv_id, 0::BIGINT, '', 0::BIGINT, '', '' FROM faults
    UNION ALL
    SELECT steps.conv_id, steps.nth, reached, cost + price, audit || edits, lines || added
    FROM ways JOIN steps
      ON steps.conv_id IS NOT DISTINCT FROM ways.conv_id AND steps.nth = ways.nth + 1 AND steps.latest = ways.latest
    QUALIFY row_number() OVER (PARTITION BY steps.conv_id, reached ORDER BY cost + price, audit || edits) = 1
),
closed AS (
    SELECT faults.* EXCLUDE (nth), cost + 5 * len(lacking) AS cost, audit || repeat('I', len(lacking)) AS audit,
           concat(lines, array_to_string([chr(10) || each_role || ':' FOR each_role IN lacking], '')) AS lines
    FROM ways JOIN grammar USING (latest)
    JOIN faults ON faults.conv_id IS NOT DISTINCT FROM ways.conv_id AND faults.nth = ways.nth
)
SELECT * EXCLUDE (lines), sha256(substr(lines, 2)) AS repaired_sha256
FROM closed
QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY cost, audit) = 1
"""

CONVERSATION_REPAIRS = f"WITH turns AS (FROM conversations) FROM ({REPAIRS_FROM_TURNS})"
