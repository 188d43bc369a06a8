SELECT machine_id, machine_name,
    CASE WHEN listed THEN false ELSE m.is_active END AS is_active,
    listed AND m.is_active IS DISTINCT FROM false AS newly_retired,
    (SELECT count(*) FROM fact_batch_production AS f WHERE f.machine_id = m.machine_id) AS fact_rows
FROM (
    SELECT *, coalesce(machine_name IN (SELECT machine_name FROM machine_retirements), false) AS listed FROM dim_machine
) AS m
