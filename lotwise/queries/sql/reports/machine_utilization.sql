-- uses: runs
SELECT stage, machine_name, machine_type, count(*) AS batch_count FROM runs WHERE machine_id IS NOT NULL GROUP BY ALL
