-- uses: loadable_rows, unpivot_stages
SELECT j.jo_id, n.stage, CASE WHEN o.fact_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    o.machine_id AS old_machine_id, m.machine_id AS new_machine_id,
    o.date_id AS old_date_id, n.date_id AS new_date_id,
    o.actual_output_units AS old_output_units, n.actual_output_units AS new_output_units,
    o.yield_pct AS old_yield_pct, CAST(n.yield_pct AS DECIMAL(6, 4)) AS new_yield_pct
FROM (
    SELECT source_file, source_row FROM loadable_rows
    QUALIFY row_number() OVER (PARTITION BY jo_number ORDER BY source_file DESC, source_row DESC) = 1
)
JOIN unpivot_stages AS n USING (source_file, source_row)
JOIN dim_job_order AS j USING (jo_number)
LEFT JOIN dim_machine AS m USING (machine_name)
LEFT JOIN fact_batch_production AS o ON o.jo_id = j.jo_id AND o.stage = n.stage
WHERE o.fact_id IS NULL
    OR (o.machine_id, o.date_id, o.actual_output_units, CAST(o.yield_pct AS DOUBLE))
        IS DISTINCT FROM (m.machine_id, n.date_id, n.actual_output_units, n.yield_pct)
