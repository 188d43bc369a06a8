WITH fact AS (SELECT * FROM fact_batch_production)
SELECT 'fact_key' AS check_name, count(*) AS failures
    FROM (SELECT 1 FROM fact GROUP BY jo_id, stage HAVING count(*) > 1)
UNION ALL SELECT 'job_order_key', count(*) FROM (SELECT 1 FROM dim_job_order GROUP BY jo_number HAVING count(*) > 1)
UNION ALL SELECT 'fact_job_order', count(jo_id) FROM fact ANTI JOIN dim_job_order USING (jo_id)
UNION ALL SELECT 'fact_product', count(product_id) FROM fact ANTI JOIN dim_product USING (product_id)
UNION ALL SELECT 'fact_machine', count(machine_id) FROM fact ANTI JOIN dim_machine USING (machine_id)
UNION ALL SELECT 'job_order_product', count(product_id) FROM dim_job_order ANTI JOIN dim_product USING (product_id)
UNION ALL SELECT 'fact_date', count(*) FROM fact WHERE date_id NOT IN (
    SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER)
    FROM generate_series(DATE '2023-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (day)
)
UNION ALL SELECT 'missing_stage', count(*) FROM dim_job_order AS j
    WHERE (SELECT count(*) FROM fact WHERE fact.jo_id = j.jo_id) < 5
UNION ALL SELECT 'size_copy', count(*) FROM fact LEFT JOIN dim_job_order AS j USING (jo_id)
    WHERE fact.batch_size IS NULL OR fact.batch_size <> j.batch_size
UNION ALL SELECT 'machine_stage', count(*) FROM fact JOIN dim_machine AS m USING (machine_id)
    WHERE fact.stage <> m.stage
UNION ALL SELECT 'undated_output', count(actual_output_units) FROM fact WHERE date_id IS NULL
UNION ALL SELECT 'before_blending', count(*) FROM fact WHERE EXISTS (
    SELECT 1 FROM fact AS b WHERE b.jo_id = fact.jo_id AND b.stage = 'dry_blending' AND fact.date_id < b.date_id
)
