-- uses: runs
SELECT generic_name, stage,
    CAST(sum(handled) AS BIGINT) AS batch_count,
    max(machine_name) FILTER (place = 1) AS top_machine,
    100 * max(handled) / sum(handled) AS top_share_pct,
    count(*) FILTER (place > 1 AND is_active) AS active_backups
FROM (
    SELECT generic_name, stage, machine_name, is_active, count(*) AS handled,
        row_number() OVER (PARTITION BY generic_name, stage ORDER BY count(*) DESC, machine_name) AS place
    FROM runs
    WHERE machine_id IS NOT NULL
    GROUP BY generic_name, stage, machine_name, is_active
)
GROUP BY generic_name, stage
