-- uses: parsed_sheet, missing_required_fields, constraint_violations
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS rows_received,
    count(missing_fields) AS missing_required, count(broken) AS breaking_rules,
    count(*) FILTER (compounding_yield > 1 OR encapsulation_yield > 1) AS overage_rows
FROM parsed_sheet
LEFT JOIN missing_required_fields USING (source_file, source_row)
LEFT JOIN (SELECT DISTINCT source_file, source_row, true AS broken FROM constraint_violations)
    USING (source_file, source_row)
GROUP BY received_date
