-- uses: runs
SELECT CAST(month(day) AS INTEGER) AS month, monthname(day) AS month_name, count(*) AS batch_count
FROM runs
WHERE stage = 'dry_blending' AND year(day) = 2025
GROUP BY ALL
