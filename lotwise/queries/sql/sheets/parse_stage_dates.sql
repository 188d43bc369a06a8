-- uses: parsed_sheet
SELECT source_file, source_row, compounding_date, compression_date, encapsulation_date, coating_date FROM parsed_sheet
