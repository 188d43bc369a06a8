-- uses: parsed_sheet
SELECT source_file, source_row, s.jo_number, s.product_name, s.generic_name, s.dosage_form, s.batch_size,
    concat_ws(',',
        CASE WHEN s.jo_number IS NULL THEN 'jo_number' END,
        CASE WHEN s.product_name IS NULL THEN 'product_name' END,
        CASE WHEN s.generic_name IS NULL THEN 'generic_name' END,
        CASE WHEN s.dosage_form IS NULL THEN 'dosage_form' END,
        CASE WHEN p.batch_size IS NULL THEN 'batch_size' END
    ) AS missing_fields
FROM batch_sheet AS s JOIN parsed_sheet AS p USING (source_file, source_row)
WHERE missing_fields <> ''
