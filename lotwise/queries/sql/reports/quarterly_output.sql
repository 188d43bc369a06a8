-- uses: runs
SELECT CAST(quarter(day) AS INTEGER) AS quarter, CAST(sum(actual_output_units) AS BIGINT) AS quarter_output,
    'Q' || quarter(day) AS quarter_label
FROM runs
WHERE stage = final_stage AND day IS NOT NULL AND actual_output_units IS NOT NULL
GROUP BY ALL
