-- uses: loaded_runs, runs
WITH loaded AS (SELECT * EXCLUDE (mode, yield_source, is_overage, source_file) FROM loaded_runs WHERE mode = 'by file')
SELECT * FROM loaded
UNION ALL
SELECT jo_number, stage, product_name, generic_name, dosage_form, lot_number, j.batch_size,
    machine_name, date_id, actual_output_units, points / 10000
FROM runs JOIN dim_job_order AS j USING (jo_id) ANTI JOIN loaded USING (jo_number)
