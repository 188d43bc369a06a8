-- uses: runs
-- Every dated final row whose batch has a blending date.
SELECT f.*, b.day AS start_date, f.day AS end_date, CAST(f.day - b.day AS INTEGER) AS lead_time_days
FROM runs AS f JOIN runs AS b ON b.jo_id = f.jo_id AND b.stage = 'dry_blending'
WHERE f.stage = f.final_stage AND f.day IS NOT NULL AND b.day IS NOT NULL
