-- uses: runs
SELECT b.jo_id, b.dosage_form, b.day AS start_date, f.day AS end_date,
    CAST(coalesce(f.day, DATE '2025-12-31') - b.day AS INTEGER) AS elapsed_days,
    if(f.day IS NULL, 'overdue', 'late') AS status
FROM (SELECT * FROM runs WHERE stage = 'dry_blending') AS b
LEFT JOIN runs AS f ON f.jo_id = b.jo_id AND f.stage = b.final_stage
WHERE elapsed_days > 21
