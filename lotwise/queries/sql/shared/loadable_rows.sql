-- uses: parsed_sheet, missing_required_fields, constraint_violations
-- The parsed rows that lack no required field and break no rule.
SELECT * FROM parsed_sheet
ANTI JOIN missing_required_fields USING (source_file, source_row)
ANTI JOIN constraint_violations USING (source_file, source_row)
