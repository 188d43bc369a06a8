-- uses: runs
SELECT * EXCLUDE (per_mille), per_mille / 10 AS low_yield_pct,
    (per_mille - lag(per_mille) OVER (PARTITION BY generic_name, dosage_form ORDER BY year, quarter)) / 10
        AS change_points
FROM (
    SELECT generic_name, dosage_form, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
        count(*) AS batch_count, count(*) FILTER (points < 9600) AS low_yield_count,
        round(low_yield_count * 1000 / batch_count) AS per_mille
    FROM runs
    WHERE stage = final_stage AND day IS NOT NULL AND points IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
