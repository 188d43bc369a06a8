-- uses: runs
SELECT if(grouping(r.machine_name) = 1, 'month', 'machine') AS scope, month,
    coalesce(r.machine_name, 'ALL') AS machine_name,
    count(*) AS batch_count, sum(points) / (count(*) * 10000) AS avg_yield, sum(points) < 9650 * count(*) AS alert
FROM (
    SELECT *, strftime(day, '%Y-%m') AS month
    FROM runs
    WHERE stage = 'encapsulation' AND day IS NOT NULL AND points IS NOT NULL
) AS r
GROUP BY GROUPING SETS ((month), (month, r.machine_name))
HAVING grouping(r.machine_name) = 1 OR count(machine_id) > 0
