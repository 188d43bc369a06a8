-- uses: checked_records
SELECT source_file,
    CAST(sum(copies) AS BIGINT) AS rows_read,
    count(*) AS rows_kept,
    count(*) FILTER (lacks_field) AS missing_required,
    count(*) FILTER (lacks_yield) AS done_without_yield,
    count(*) FILTER (breaks_rule) AS breaking_rules,
    NOT bool_or(lacks_field OR lacks_yield OR breaks_rule) AS passed
FROM checked_records
WHERE mode = 'by file'
GROUP BY source_file
