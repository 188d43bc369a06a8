-- Brute force: every pair of spellings is compared, and every chain of links is followed.
WITH RECURSIVE spellings AS (
    SELECT generic_name, count(*) AS row_count,
        array_to_string([
            word FOR word IN regexp_extract_all(replace(upper(generic_name), 'ẞ', 'SS'), '[A-Z0-9]+') IF word <> 'AS'
        ], '') AS plain
    FROM batch_sheet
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
    UNION
    SELECT generic_name, other FROM reached JOIN links ON member = one
)
SELECT s.generic_name, s.row_count,
    first(m.generic_name ORDER BY m.row_count DESC, m.generic_name) AS suggested_name,
    count(*) AS cluster_size
FROM spellings AS s JOIN reached USING (generic_name) JOIN spellings AS m ON m.generic_name = member
GROUP BY s.generic_name, s.row_count
