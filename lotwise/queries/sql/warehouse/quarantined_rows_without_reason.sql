-- uses: loadable_rows, cleaned_records, accepted_records
SELECT source_file, source_row, jo_number, product_name
FROM batch_sheet ANTI JOIN loadable_rows USING (source_file, source_row)
UNION ALL
SELECT source_file, source_row, jo_number, product_name
FROM cleaned_records ANTI JOIN accepted_records USING (mode, source_file, source_row)
WHERE mode = 'backfill'
