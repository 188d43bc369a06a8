-- uses: routed_products
-- Every fact row with its day, its yield in ten-thousandths, and the columns of its product and machine.
SELECT
    f.* EXCLUDE (created_at), p.* EXCLUDE (product_id), machine_name, machine_type, is_active,
    CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day,
    CAST(yield_pct * 10000 AS BIGINT) AS points
FROM fact_batch_production AS f
JOIN routed_products AS p USING (product_id)
LEFT JOIN dim_machine USING (machine_id)
