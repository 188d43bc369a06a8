-- uses: runs
WITH finished AS (
    SELECT dosage_form, day, sum(actual_output_units) AS units
    FROM runs
    WHERE stage = final_stage AND day IS NOT NULL AND actual_output_units IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT dosage_form,
        CAST(unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM finished)) AS DATE) AS full_date
    FROM (SELECT DISTINCT dosage_form FROM finished)
)
SELECT c.dosage_form, full_date,
    CAST(sum(if(day = full_date, units, 0)) AS BIGINT) AS output_units,
    CAST(sum(if(day >= date_trunc('month', full_date), units, 0)) AS BIGINT) AS mtd_units,
    CAST(sum(if(day >= date_trunc('year', full_date), units, 0)) AS BIGINT) AS ytd_units,
    sum(if(day > full_date - 30, units, 0)) / 30 AS rolling_avg_units
FROM calendar AS c LEFT JOIN finished AS f ON f.dosage_form = c.dosage_form AND day <= full_date
GROUP BY ALL
