WITH slash_dates AS (
    SELECT source_file, date_column,
        regexp_extract(cell, '^[\t-\r\x{85}\p{Z}]*(\d\d?/\d\d?/\d{4})[\t-\r\x{85}\p{Z}]*$', 1) AS bare,
        bare NOT LIKE '%/0000' AND try_strptime(bare, '%m/%d/%Y') IS NOT NULL AS is_month_first,
        bare NOT LIKE '%/0000' AND try_strptime(bare, '%d/%m/%Y') IS NOT NULL AS is_day_first
    FROM (
        UNPIVOT (SELECT source_file, COLUMNS('_date$') FROM batch_sheet)
        ON COLUMNS('_date$') INTO NAME date_column VALUE cell
    )
    WHERE bare <> ''
)
SELECT source_file, date_column,
    count(*) FILTER (is_month_first AND NOT is_day_first) AS month_first_votes,
    count(*) FILTER (is_day_first AND NOT is_month_first) AS day_first_votes,
    CASE sign(month_first_votes - day_first_votes)
        WHEN 1 THEN 'month_first' WHEN -1 THEN 'day_first' ELSE 'ambiguous'
    END AS date_order
FROM slash_dates
GROUP BY source_file, date_column
HAVING month_first_votes = day_first_votes OR least(month_first_votes, day_first_votes) > 0
