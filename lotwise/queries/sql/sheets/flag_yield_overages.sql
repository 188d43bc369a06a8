-- uses: parsed_sheet
SELECT source_file, source_row, jo_number, compounding_yield, encapsulation_yield,
    coalesce(compounding_yield > 1, false) AS compounding_overage,
    coalesce(encapsulation_yield > 1, false) AS encapsulation_overage
FROM parsed_sheet
