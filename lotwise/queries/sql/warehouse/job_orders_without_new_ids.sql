-- uses: loadable_rows, correct_generic_names
WITH offered AS (
    SELECT jo_number, batch_size, lot_number, product_name, g.generic_name, dosage_form
    FROM loadable_rows JOIN correct_generic_names AS g USING (source_file, source_row)
    QUALIFY row_number() OVER (PARTITION BY jo_number ORDER BY source_file DESC, source_row DESC) = 1
),
held AS (
    SELECT jo_id, jo_number, batch_size, lot_number, product_name, generic_name, dosage_form
    FROM dim_job_order JOIN dim_product USING (product_id)
),
changed AS (SELECT * FROM offered EXCEPT SELECT * EXCLUDE (jo_id) FROM held)
SELECT jo_id, changed.*, CASE WHEN jo_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changed LEFT JOIN dim_job_order USING (jo_number)
UNION ALL
SELECT *, 'unchanged' FROM held ANTI JOIN changed USING (jo_number)
