-- uses: machine_cells
SELECT machine_id, machine_name,
    coalesce(n.machine_type, o.machine_type) AS machine_type,
    coalesce(n.stage, o.stage) AS stage,
    CASE WHEN machine_id IS NULL THEN true ELSE is_active END AS is_active,
    machine_id IS NULL AS is_new
FROM dim_machine AS o
FULL JOIN (
    SELECT machine_name, arg_max(machine_type, role) AS machine_type, arg_max(stage, role) AS stage
    FROM machine_cells
    WHERE length(machine_name) <= 255
    GROUP BY machine_name
) AS n USING (machine_name)
