-- uses: parsed_sheet
SELECT source_file, source_row, batch_size, compression_units, encapsulation_units, coating_units,
    compounding_yield, compression_yield, encapsulation_yield, coating_yield
FROM parsed_sheet
