-- uses: runs
SELECT fact_id, jo_id, j.batch_size, r.product_id, generic_name, dosage_form, stage, machine_name, date_id,
    actual_output_units, yield_pct
FROM runs AS r JOIN dim_job_order AS j USING (jo_id)
