-- uses: runs
SELECT generic_name, CAST(sum(actual_output_units) AS BIGINT) AS total_output_units,
    printf('%.1fM', round(total_output_units / 100000) / 10) AS label
FROM runs
WHERE stage = final_stage AND actual_output_units IS NOT NULL
GROUP BY generic_name
ORDER BY total_output_units DESC, generic_name
LIMIT 10
