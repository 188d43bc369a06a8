-- uses: runs
SELECT dosage_form, CAST(sum(actual_output_units) AS BIGINT) AS total_output,
    printf('%.1fM', round(total_output / 100000) / 10) AS label
FROM runs
WHERE stage = final_stage AND day IS NOT NULL AND actual_output_units IS NOT NULL
GROUP BY dosage_form
