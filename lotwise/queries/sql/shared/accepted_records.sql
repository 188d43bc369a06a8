-- uses: checked_records, validation_gate
-- What gets into the warehouse: a load takes the files that pass the gate, a backfill the sound records.
SELECT * FROM checked_records
WHERE CASE mode
    WHEN 'by file' THEN source_file IN (SELECT source_file FROM validation_gate WHERE passed)
    WHEN 'backfill' THEN NOT lacks_yield AND NOT breaks_rule
END
