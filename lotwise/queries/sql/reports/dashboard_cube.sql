-- uses: runs
SELECT CAST(grouping(r.month, r.dosage_form, r.stage, r.machine) AS INTEGER) AS rollup_level,
    coalesce(r.month, 'ALL') AS month, coalesce(r.dosage_form, 'ALL') AS dosage_form, coalesce(r.stage, 'ALL') AS stage,
    coalesce(r.machine, 'ALL') AS machine_name,
    count(*) AS stage_runs, count(DISTINCT jo_id) AS job_orders,
    CAST(sum(actual_output_units) AS BIGINT) AS output_units, sum(points) / (count(points) * 10000) AS avg_yield
FROM (
    SELECT *, strftime(day, '%Y-%m') AS month, coalesce(machine_name, '(none)') AS machine
    FROM runs
    WHERE day IS NOT NULL
) AS r
GROUP BY CUBE (r.month, r.dosage_form, r.stage, r.machine)
HAVING count(*) > 0
