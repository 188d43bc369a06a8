-- uses: parsed_sheet, machine_cells
SELECT 'dim_job_order' AS table_name, jo_number AS key_value,
    count(DISTINCT (product_name, dosage_form, batch_size, lot_number)) AS versions, count(*) AS mentions
FROM parsed_sheet
WHERE jo_number IS NOT NULL
GROUP BY jo_number
HAVING versions > 1
UNION ALL
SELECT 'dim_machine', machine_name, count(DISTINCT role) AS versions, count(*)
FROM machine_cells
GROUP BY machine_name
HAVING versions > 1
