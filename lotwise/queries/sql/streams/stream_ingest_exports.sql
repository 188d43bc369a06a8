-- uses: ingest_sheet_exports
SELECT * FROM ingest_sheet_exports
