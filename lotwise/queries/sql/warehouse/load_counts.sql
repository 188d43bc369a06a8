-- uses: accepted_records, loaded_machines, loaded_runs, runs
-- For stored rows that carry no lineage yet, so that every one that is loaded again gets at least that.
WITH offered (table_name, is_known, differs) AS (
    SELECT 'dim_product', product_id IS NOT NULL, false
    FROM (SELECT DISTINCT product_name, generic_name, dosage_form FROM accepted_records WHERE mode = 'by file')
    LEFT JOIN dim_product USING (product_name, generic_name, dosage_form)
    UNION ALL
    SELECT 'dim_machine', machine_id IS NOT NULL, (n.machine_type, n.stage) <> (o.machine_type, o.stage)
    FROM loaded_machines AS n LEFT JOIN dim_machine AS o USING (machine_name)
    UNION ALL
    SELECT 'dim_date', false, false FROM generate_series(DATE '2023-01-01', DATE '2030-12-31', INTERVAL 1 DAY)
    UNION ALL
    SELECT 'dim_job_order', jo_id IS NOT NULL,
        (n.product_name, n.generic_name, n.dosage_form, n.batch_size, n.lot_number)
            IS DISTINCT FROM (p.product_name, p.generic_name, p.dosage_form, o.batch_size, o.lot_number)
    FROM loaded_runs AS n LEFT JOIN dim_job_order AS o USING (jo_number) LEFT JOIN dim_product AS p USING (product_id)
    WHERE mode = 'by file' AND stage = 'dry_blending'
    UNION ALL
    SELECT 'fact_batch_production', fact_id IS NOT NULL,
        (n.product_name, n.generic_name, n.dosage_form, n.batch_size)
            IS DISTINCT FROM (o.product_name, o.generic_name, o.dosage_form, o.batch_size)
        OR (n.machine_name, n.date_id, n.actual_output_units, CAST(n.yield_pct * 10000 AS BIGINT))
            IS DISTINCT FROM (o.machine_name, o.date_id, o.actual_output_units, o.points)
    FROM loaded_runs AS n LEFT JOIN dim_job_order USING (jo_number) LEFT JOIN runs AS o USING (jo_id, stage)
    WHERE mode = 'by file'
)
SELECT table_name,
    count(is_known) AS rows_processed,
    count(*) FILTER (NOT is_known) AS inserted,
    count(*) FILTER (is_known AND differs) AS updated,
    count(*) FILTER (is_known AND NOT differs AND table_name = 'dim_product') AS unchanged,
    count(*) FILTER (is_known AND NOT differs AND table_name <> 'dim_product') AS lineage_only
FROM unnest(['dim_product', 'dim_machine', 'dim_date', 'dim_job_order', 'fact_batch_production']) AS loaded (table_name)
LEFT JOIN offered USING (table_name)
GROUP BY table_name
