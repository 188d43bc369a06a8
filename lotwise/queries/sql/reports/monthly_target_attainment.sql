-- uses: runs, targets_as_of
SELECT strftime(day, '%Y-%m') AS month, stage, count(*) AS batch_count,
    count(*) FILTER (NOT below_target) AS on_target_count,
    round(on_target_count * 1000 / batch_count) / 10 AS on_target_pct
FROM runs JOIN targets_as_of USING (fact_id, stage)
WHERE below_target IS NOT NULL AND stage <> 'wet_granulation'
GROUP BY month, stage
