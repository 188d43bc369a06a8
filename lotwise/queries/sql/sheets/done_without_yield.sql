-- uses: filled_yields, parsed_sheet
SELECT source_file, source_row, stage, jo_number, product_name,
    CASE stage WHEN 'compression' THEN compression_date WHEN 'coating' THEN coating_date ELSE encapsulation_date END
        AS stage_date,
    CASE WHEN stage_yield IS NULL THEN 'NONE' ELSE yield_source END AS remedy
FROM filled_yields JOIN parsed_sheet USING (source_file, source_row)
WHERE mode = 'by file' AND yield_source <> 'RECORDED'
