-- uses: runs
SELECT fact_id, product_id, stage, date_id, yield_pct, total / 200000 AS baseline_mean,
    sqrt((squares * 20 - total * total) / (20 * 19)) / 10000 AS baseline_sd,
    if(points * 20 < total, 'low', 'high') AS direction
FROM (
    SELECT *, list_sum(baseline) AS total, list_sum([one * one FOR one IN baseline]) AS squares
    FROM (
        SELECT *, list(points) OVER (
            PARTITION BY product_id, stage ORDER BY date_id, jo_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
        ) AS baseline
        FROM runs
        WHERE day IS NOT NULL AND points IS NOT NULL
    )
    WHERE len(baseline) = 20
)
WHERE (points * 20 - total) * (points * 20 - total) * 19 > 9 * 20 * (squares * 20 - total * total)
