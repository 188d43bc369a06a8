SELECT source_file, source_row, coalesce(corrected_name, generic_name) AS generic_name,
    coalesce(corrected_name <> raw_name, false) AS was_corrected
FROM batch_sheet LEFT JOIN generic_corrections ON generic_name = raw_name
