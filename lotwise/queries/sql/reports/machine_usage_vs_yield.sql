-- uses: runs
SELECT stage, machine_name, count(*) AS batch_count, round(sum(points) / count(*)) / 100 AS avg_yield_pct
FROM runs
WHERE stage IN ('compression', 'coating', 'encapsulation') AND machine_id IS NOT NULL AND points IS NOT NULL
GROUP BY stage, machine_name
