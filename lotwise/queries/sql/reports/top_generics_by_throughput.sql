-- uses: runs
SELECT generic_name, dosage_form, CAST(sum(actual_output_units) AS BIGINT) AS total_units
FROM runs
WHERE actual_output_units IS NOT NULL
GROUP BY generic_name, dosage_form
ORDER BY total_units DESC, generic_name, dosage_form
LIMIT 10
