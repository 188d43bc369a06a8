-- uses: runs, latest_targets
SELECT stage, mean_points / 100 AS avg_yield_pct, target_points / 100 AS target_pct,
    (mean_points - target_points) / 100 AS gap
FROM (
    SELECT stage, round(sum(points) / count(*)) AS mean_points,
        CAST(max(target_yield) * 10000 AS BIGINT) AS target_points
    FROM runs JOIN latest_targets USING (stage, dosage_form)
    WHERE points IS NOT NULL
    GROUP BY stage
)
