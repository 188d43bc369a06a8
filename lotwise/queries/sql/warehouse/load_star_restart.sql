-- uses: load_counts
SELECT phase, table_name,
    stored_rows + CASE WHEN phase = 'stopped' THEN 0 ELSE inserted END AS row_count,
    CASE WHEN phase = 'restarted' THEN inserted ELSE 0 END AS rows_added,
    CAST(0 AS BIGINT) AS changed_ids
FROM (SELECT *, unnest(['stopped', 'restarted', 'rerun']) AS phase FROM load_counts)
JOIN (
    VALUES ('dim_product', (SELECT count(*) FROM dim_product)),
        ('dim_machine', (SELECT count(*) FROM dim_machine)),
        ('dim_date', 0),
        ('dim_job_order', (SELECT count(*) FROM dim_job_order)),
        ('fact_batch_production', (SELECT count(*) FROM fact_batch_production))
) AS stored_tables (table_name, stored_rows) USING (table_name)
