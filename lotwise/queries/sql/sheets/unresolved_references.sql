-- uses: sheet_cells, machine_cells, correct_generic_names
SELECT source_file, source_row, 'product_name' AS column_name, 'dim_product' AS dimension, s.product_name AS cell_text
FROM batch_sheet AS s JOIN correct_generic_names AS g USING (source_file, source_row)
WHERE s.product_name IS NOT NULL AND g.generic_name IS NOT NULL AND s.dosage_form IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dim_product AS p
    WHERE p.product_name = s.product_name AND p.generic_name = g.generic_name AND p.dosage_form = s.dosage_form
)
UNION ALL
SELECT source_file, source_row, column_name, 'dim_machine', cell_text
FROM machine_cells ANTI JOIN dim_machine USING (machine_name)
UNION ALL
SELECT source_file, source_row, column_name, 'dim_date', cell_text
FROM sheet_cells
WHERE year(day) NOT BETWEEN 2023 AND 2030
