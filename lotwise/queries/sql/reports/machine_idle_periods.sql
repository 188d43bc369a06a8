-- uses: runs
WITH worked AS (SELECT DISTINCT stage, machine_id, day FROM runs WHERE machine_id IS NOT NULL AND day IS NOT NULL),
judged AS (
    SELECT machine_id, machine_name, stage, is_active, day, busy.day IS NOT NULL AS is_busy,
        count(busy.day) OVER (PARTITION BY machine_id ORDER BY day) AS busy_before,
        count(busy.day) OVER (PARTITION BY machine_id ORDER BY day DESC) AS busy_after
    FROM dim_machine
    JOIN (SELECT DISTINCT stage, day FROM worked) AS working USING (stage)
    LEFT JOIN (SELECT DISTINCT machine_id, day FROM worked) AS busy USING (machine_id, day)
)
SELECT machine_id, machine_name, stage, is_active, min(day) AS first_day, max(day) AS last_day, count(*) AS idle_days,
    CASE
        WHEN busy_before = 0 AND busy_after = 0 THEN 'throughout'
        WHEN busy_before = 0 THEN 'leading'
        WHEN busy_after = 0 THEN 'ongoing'
        ELSE 'between_runs'
    END AS kind
FROM judged
WHERE NOT is_busy
GROUP BY machine_id, machine_name, stage, is_active, busy_before, busy_after
