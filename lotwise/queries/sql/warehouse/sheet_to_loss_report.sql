-- uses: backfill_star_schema
WITH weighed AS (
    SELECT stage, yield_source, CAST(batch_size AS DECIMAL(20, 0)) AS size, CAST(yield_pct AS DECIMAL(5, 4)) AS yield,
        max(yield) FILTER (stage = 'dry_blending') OVER (PARTITION BY jo_number) AS blending,
        max(yield) FILTER (stage = 'compression') OVER (PARTITION BY jo_number) AS pressing
    FROM backfill_star_schema
    WHERE yield_pct IS NOT NULL
)
SELECT stage,
    count(*) AS batch_count,
    count(*) FILTER (yield_source <> 'RECORDED') AS estimated_count,
    CAST(round(sum(
        size * (1.0 - yield)
            * coalesce(CASE WHEN stage <> 'dry_blending' THEN blending END, 1.0)
            * coalesce(CASE WHEN stage = 'coating' THEN pressing END, 1.0)
    )) AS DOUBLE) AS total_loss_units
FROM weighed
GROUP BY stage
