-- One row per job order and stage that has a yield, with the exact input and loss.
SELECT f.jo_id, j.product_id, f.stage, f.yield_pct,
    CAST(j.batch_size AS DECIMAL(20, 0)) * coalesce(b.yield_pct, 1.0) * coalesce(c.yield_pct, 1.0) AS input_units,
    input_units * (1.0 - f.yield_pct) AS loss
FROM fact_batch_production AS f
JOIN dim_job_order AS j ON j.jo_id = f.jo_id
LEFT JOIN fact_batch_production AS b ON b.jo_id = f.jo_id AND b.stage = 'dry_blending' AND f.stage <> 'dry_blending'
LEFT JOIN fact_batch_production AS c ON c.jo_id = f.jo_id AND c.stage = 'compression' AND f.stage = 'coating'
WHERE f.yield_pct IS NOT NULL AND f.stage <> 'wet_granulation'
