-- uses: parsed_sheet
SELECT jo_number, source_file, source_row, product_name, lot_number, batch_size,
    compounding_date, compression_date, encapsulation_date, coating_date, count(*) OVER batch AS entries
FROM parsed_sheet
WHERE jo_number IS NOT NULL
WINDOW batch AS (PARTITION BY jo_number)
QUALIFY row_number() OVER (batch ORDER BY source_file DESC, source_row DESC) = 1
