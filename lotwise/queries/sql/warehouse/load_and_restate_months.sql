-- uses: load_star_schema
WITH states AS (
    SELECT false AS is_new, stage, date_id, j.batch_size, actual_output_units, points / 10000 AS stage_yield
    FROM runs JOIN dim_job_order AS j USING (jo_id)
    UNION ALL
    SELECT true, stage, date_id, batch_size, actual_output_units, yield_pct FROM load_star_schema
)
SELECT printf('%d-%02d', date_id // 10000, date_id // 100 % 100) AS month, stage,
    count(*) FILTER (NOT is_new) AS old_runs,
    count(*) FILTER (is_new) AS new_runs,
    CAST(coalesce(sum(batch_size) FILTER (NOT is_new), 0) AS BIGINT) AS old_planned_units,
    CAST(coalesce(sum(batch_size) FILTER (is_new), 0) AS BIGINT) AS new_planned_units,
    CAST(coalesce(sum(actual_output_units) FILTER (NOT is_new), 0) AS BIGINT) AS old_output_units,
    CAST(coalesce(sum(actual_output_units) FILTER (is_new), 0) AS BIGINT) AS new_output_units,
    avg(stage_yield) FILTER (NOT is_new) AS old_avg_yield,
    avg(stage_yield) FILTER (is_new) AS new_avg_yield
FROM states
WHERE date_id IS NOT NULL
GROUP BY month, stage
