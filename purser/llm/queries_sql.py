"""DuckDB SQL equivalents of the queries in `purser.llm.queries` that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
stored AS (
    SELECT *, if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS response FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
    if(response = page_id, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM stored
"""

BOILERPLATE_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
),
shared AS (SELECT line_key FROM keyed WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10),
judged AS (SELECT *, line_key IN (SELECT line_key FROM shared) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
),
places AS (
    SELECT lang, words, generate_subscripts(words, 1) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
counts AS MATERIALIZED (
    SELECT lang, words[place : place + extra] AS words, count(*) AS f
    FROM places, range(4) AS lengths(extra) WHERE place + extra <= len(words) GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS MATERIALIZED (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30),
cuts AS (
    SELECT c.*, head.f AS l, rest.f AS r, (2000000::HUGEINT * a // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[: k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
),
inner_phrases AS (
    SELECT lang, words[i : j] AS words, a AS longer
    FROM candidates, range(1, 4) AS firsts(i), range(2, 5) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts c
    WHERE NOT EXISTS (FROM inner_phrases i WHERE i.lang = c.lang AND i.words = c.words AND 100 * longer >= 80 * c.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM standing JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
