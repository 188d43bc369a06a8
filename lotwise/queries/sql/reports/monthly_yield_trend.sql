-- uses: runs
SELECT strftime(day, '%Y-%m') AS month, strftime(day, '%b') AS month_short, stage,
    round(sum(points) / count(*)) / 100 AS avg_yield_pct
FROM runs
WHERE points IS NOT NULL AND stage <> 'wet_granulation' AND year(day) = 2025
GROUP BY ALL
