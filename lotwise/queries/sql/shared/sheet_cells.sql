-- One row per non-null cell of the sheet, with the number (as a double and as a decimal) or the day it reads as.
WITH trimmed AS (
    SELECT *, regexp_replace(
        CASE WHEN column_name = 'coating_yield' THEN replace(replace(cell_text, ',', '.'), '%', '') ELSE cell_text END,
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    ) AS bare
    FROM (
        UNPIVOT (SELECT * EXCLUDE (received_at) FROM batch_sheet)
        ON COLUMNS(* EXCLUDE (source_file, source_row)) INTO NAME column_name VALUE cell_text
    )
),
numerals AS (
    SELECT *, CASE
        WHEN regexp_matches(column_name, '_(size|units|yield)$')
            AND regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(bare AS DECIMAL(38, 20))
    END AS written
    FROM trimmed
)
SELECT
    source_file, source_row, column_name, cell_text,
    CASE
        WHEN column_name <> 'batch_size' THEN written
        WHEN written = floor(written) AND (written <> 0 OR TRY_CAST(bare AS DOUBLE) = 0) THEN written
    END AS exact,
    CASE
        WHEN column_name = 'coating_yield' AND exact > 10 THEN CAST(exact || 'e-2' AS DOUBLE)
        WHEN exact IS NOT NULL THEN CAST(bare AS DOUBLE)
    END AS number,
    CASE
        WHEN NOT ends_with(column_name, '_date') OR regexp_matches(bare, '^0000-|/0000$') THEN NULL
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN TRY_CAST(bare[:10] AS DATE)
        WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}') THEN CAST(try_strptime(bare, '%m/%d/%Y') AS DATE)
    END AS day
FROM numerals
