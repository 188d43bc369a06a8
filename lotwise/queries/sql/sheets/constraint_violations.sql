-- uses: sheet_cells
SELECT source_file, source_row, column_name,
    CASE
        WHEN column_name = 'dosage_form' AND cell_text NOT IN (
            'CAPSULE', 'FILM-COATED TABLET', 'TABLET', 'SUSTAINED-RELEASE TABLET', 'EXTENDED RELEASE TABLET',
            'BILAYER TABLET', 'ENTERIC-COATED TABLET', 'MODIFIED RELEASE TABLET'
        ) THEN 'enum'
        WHEN column_name IN ('jo_number', 'lot_number') AND length(cell_text) > 50 THEN 'length'
        WHEN column_name IN ('product_name', 'generic_name') AND length(cell_text) > 255 THEN 'length'
        WHEN regexp_matches(column_name, 'granulator|blender|_machine') AND length(cell_text) > 255
            AND NOT regexp_matches(cell_text, '(?i)c/o|logbook') THEN 'length'
        WHEN column_name = 'batch_size' AND number NOT BETWEEN 1 AND 9999999999 THEN 'range'
        WHEN ends_with(column_name, '_units') AND number NOT BETWEEN 0 AND 9999999999 THEN 'range'
        WHEN ends_with(column_name, '_yield') AND number NOT BETWEEN 0 AND 1.5 THEN 'range'
        WHEN year(day) NOT BETWEEN 2023 AND 2030 THEN 'calendar'
    END AS rule_name,
    cell_text
FROM sheet_cells
WHERE rule_name IS NOT NULL
