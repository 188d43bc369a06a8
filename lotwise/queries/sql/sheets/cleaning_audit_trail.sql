-- uses: sheet_cells, filled_yields, correct_generic_names
WITH typed AS (
    SELECT * FROM (SELECT * EXCLUDE (received_at) FROM batch_sheet)
    UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (source_file, source_row))))
),
by_file AS (SELECT * FROM filled_yields WHERE mode = 'by file'),
cleaned AS (
    SELECT source_file, source_row, column_name, typed.cell_text, exact, day, yield_source,
        replace(upper(typed.cell_text), 'ẞ', 'SS') AS capitals,
        CASE WHEN ends_with(column_name, '_yield') THEN coalesce(stage_yield, number) END AS new_yield,
        CASE
            WHEN column_name = 'generic_name' THEN generic_name
            WHEN regexp_matches(column_name, '_(machine|status)$') THEN coalesce(status, capitals)
        END AS new_text,
        status IS NOT NULL AS is_inferable
    FROM typed
    LEFT JOIN sheet_cells USING (source_file, source_row, column_name)
    LEFT JOIN (SELECT source_file, source_row, stage || '_yield' AS column_name, stage_yield, yield_source FROM by_file)
        USING (source_file, source_row, column_name)
    LEFT JOIN (SELECT source_file, source_row, stage || '_status' AS column_name, status FROM by_file)
        USING (source_file, source_row, column_name)
    JOIN correct_generic_names USING (source_file, source_row)
)
SELECT source_file, source_row, column_name,
    CASE
        WHEN yield_source IN ('DERIVED', 'IMPUTED') AND new_yield IS NOT NULL THEN lower(yield_source)
        WHEN regexp_matches(column_name, '_(size|units|yield|date)$') AND exact IS NULL AND day IS NULL
            AND regexp_matches(cell_text, '[^\t-\r\x{85}\p{Z}]') THEN 'unreadable'
        WHEN column_name = 'coating_yield' AND exact > 10 THEN 'rescaled'
        WHEN column_name = 'generic_name' AND new_text <> cell_text THEN 'corrected'
        WHEN is_inferable AND capitals IS DISTINCT FROM new_text THEN 'inferred'
        WHEN new_text <> cell_text THEN 'upper_cased'
    END AS change_kind,
    cell_text, new_yield, new_text
FROM cleaned
WHERE change_kind IS NOT NULL
