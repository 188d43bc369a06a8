-- uses: sheet_cells
-- Every sheet row with its numbers and dates read, and its remarks and finishing machines in upper case.
SELECT
    source_file, source_row, received_at, jo_number, product_name, generic_name, dosage_form, lot_number,
    granulator, blender, replace(upper(COLUMNS('_(machine|status)$')), 'ẞ', 'SS'),
    cells.* EXCLUDE (source_file, source_row)
FROM batch_sheet
LEFT JOIN (
    SELECT
        source_file, source_row,
        CAST(max(exact) FILTER (column_name = 'batch_size') AS BIGINT) AS batch_size,
        max(day) FILTER (column_name = 'compounding_date') AS compounding_date,
        max(day) FILTER (column_name = 'compression_date') AS compression_date,
        max(day) FILTER (column_name = 'encapsulation_date') AS encapsulation_date,
        max(day) FILTER (column_name = 'coating_date') AS coating_date,
        max(number) FILTER (column_name = 'compression_units') AS compression_units,
        max(number) FILTER (column_name = 'encapsulation_units') AS encapsulation_units,
        max(number) FILTER (column_name = 'coating_units') AS coating_units,
        max(number) FILTER (column_name = 'compounding_yield') AS compounding_yield,
        max(number) FILTER (column_name = 'compression_yield') AS compression_yield,
        max(number) FILTER (column_name = 'encapsulation_yield') AS encapsulation_yield,
        max(number) FILTER (column_name = 'coating_yield') AS coating_yield
    FROM sheet_cells
    GROUP BY source_file, source_row
) AS cells USING (source_file, source_row)
