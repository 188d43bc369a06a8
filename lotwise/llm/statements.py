"""DuckDB statements that say independently what some of the queries return. The tests compare the two."""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, position, line, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
),
common AS (
    SELECT line_key, max(doc_id) AS owner FROM lines
    WHERE length(line_key) >= 20
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 3
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (doc_id <> owner) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (owner IS NULL OR doc_id = owner), ''))
        AS kept_sha256
FROM lines LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER equals AS keep_id,
    count(*) OVER equals AS group_size,
    doc_id = max(doc_id) OVER equals AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equals AS (PARTITION BY coalesce(text, ''))
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (
        SELECT lang, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
            AS phrase
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY lang, phrase
    HAVING count(*) >= 100
),
covered AS (
    SELECT lang, array_to_string(words[opening : closing], ' ') AS phrase, max(a) AS most
    FROM frequent, range(1, 6) AS openings(opening), range(1, 6) AS closings(closing)
    WHERE opening < closing AND closing <= len(words) AND closing - opening + 1 < len(words)
    GROUP BY ALL
),
cuts AS (
    SELECT lang, phrase, a, words, unnest(range(1, len(words))) AS k
    FROM frequent LEFT JOIN covered USING (lang, phrase)
    WHERE most IS NULL OR most < a
),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, one.a AS l, other.a AS r, n,
        (1000::HUGEINT * cuts.a * n // (one.a::HUGEINT * other.a))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS one ON one.lang = cuts.lang AND one.words = cuts.words[1 : k]
    JOIN frequent AS other ON other.lang = cuts.lang AND other.words = cuts.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""
