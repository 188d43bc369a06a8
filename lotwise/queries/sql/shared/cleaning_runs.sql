-- uses: parsed_sheet, loadable_rows
-- The three ways in which rows are put together for cleaning. Means and duplicates stay within a mode and run.
SELECT 'together' AS mode, '' AS run, * FROM parsed_sheet
UNION ALL SELECT 'by file', source_file, * FROM parsed_sheet
UNION ALL SELECT 'backfill', '', * FROM loadable_rows
