-- uses: loaded_runs, runs
SELECT jo_number, stage, loaded.source_file,
    stored.machine_name AS old_machine_name, loaded.machine_name AS new_machine_name,
    stored.date_id AS old_date_id, loaded.date_id AS new_date_id,
    stored.actual_output_units AS old_actual_output_units, loaded.actual_output_units AS new_actual_output_units,
    stored.yield_pct AS old_yield_pct, CAST(loaded.yield_pct AS DECIMAL(6, 4)) AS new_yield_pct
FROM (SELECT * FROM loaded_runs WHERE mode = 'by file') AS loaded
JOIN (SELECT runs.*, jo_number FROM runs JOIN dim_job_order USING (jo_id)) AS stored USING (jo_number, stage)
WHERE old_machine_name IS DISTINCT FROM new_machine_name
    OR old_date_id IS DISTINCT FROM new_date_id
    OR old_actual_output_units IS DISTINCT FROM new_actual_output_units
    OR old_yield_pct IS DISTINCT FROM new_yield_pct
