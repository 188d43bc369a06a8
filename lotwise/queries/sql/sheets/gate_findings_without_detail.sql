-- uses: checked_records
SELECT source_file, source_row, jo_number, product_name, check_name
FROM checked_records, LATERAL (
    VALUES ('missing_required', lacks_field), ('done_without_yield', lacks_yield), ('breaking_rules', breaks_rule),
        ('duplicate', copies > 1)
) AS checks (check_name, applies)
WHERE mode = 'by file' AND applies
