-- uses: runs
SELECT dosage_form, stage, round(sum(points) / count(*)) / 100 AS avg_yield_pct, count(*) AS batch_count
FROM runs
WHERE points IS NOT NULL AND stage <> 'wet_granulation'
GROUP BY ALL
