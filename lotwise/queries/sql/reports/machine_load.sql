SELECT machine_name, machine_type, stage,
    (SELECT count(*) FROM fact_batch_production AS f WHERE f.machine_id = dim_machine.machine_id) AS batches_processed
FROM dim_machine SEMI JOIN fact_batch_production USING (machine_id)
