-- uses: runs, latest_targets
SELECT stage, count(*) AS total_batches, count(*) FILTER (yield_pct < target_yield) AS below_target_count,
    round(below_target_count * 1000 / total_batches) / 10 AS below_target_pct
FROM runs JOIN latest_targets USING (stage, dosage_form)
WHERE points IS NOT NULL AND stage <> 'wet_granulation'
GROUP BY stage
