-- Brute force over the typed and the stored names together.
WITH RECURSIVE spellings AS (
    SELECT generic_name, count(*) FILTER (NOT in_warehouse) AS row_count, bool_or(in_warehouse) AS is_stored,
        array_to_string([
            word FOR word IN regexp_extract_all(replace(upper(generic_name), 'ẞ', 'SS'), '[A-Z0-9]+') IF word <> 'AS'
        ], '') AS plain
    FROM (
        SELECT generic_name, false AS in_warehouse FROM batch_sheet UNION ALL SELECT generic_name, true FROM dim_product
    )
    WHERE generic_name IS NOT NULL
    GROUP BY generic_name
),
links AS MATERIALIZED (
    SELECT a.generic_name AS one, b.generic_name AS other
    FROM spellings AS a JOIN spellings AS b ON length(b.plain) BETWEEN length(a.plain) - 1 AND length(a.plain) + 1
    WHERE a.plain <> '' AND b.plain <> '' AND levenshtein(a.plain, b.plain) <= 1
),
reached (generic_name, member) AS (
    SELECT generic_name, generic_name FROM spellings
    WHERE NOT is_stored AND generic_name NOT IN (SELECT raw_name FROM generic_corrections)
    UNION
    SELECT generic_name, other FROM reached JOIN links ON member = one
),
pairs AS (
    SELECT s.generic_name AS raw_name, s.row_count, m.generic_name AS name, m.row_count AS uses, m.plain,
        CAST(levenshtein(s.plain, m.plain) AS INTEGER) AS edits,
        rank() OVER (PARTITION BY s.generic_name ORDER BY levenshtein(s.plain, m.plain)) AS place
    FROM spellings AS s JOIN reached USING (generic_name) JOIN spellings AS m ON m.generic_name = member
    WHERE m.is_stored
)
SELECT raw_name, first(name ORDER BY edits, uses DESC, name) AS corrected_name, row_count, count(*) AS candidates,
    min(edits) AS distance, count(DISTINCT plain) FILTER (place = 1) > 1 AS is_tied
FROM pairs
GROUP BY raw_name, row_count
