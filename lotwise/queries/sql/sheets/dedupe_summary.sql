-- uses: dedupe_batch_rows
SELECT count(*) AS rows_before, count(*) - count(kept) AS rows_dropped, count(kept) AS rows_remaining
FROM batch_sheet
LEFT JOIN (SELECT source_file, source_row, true AS kept FROM dedupe_batch_rows) USING (source_file, source_row)
