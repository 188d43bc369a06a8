-- uses: correct_generic_names
SELECT product_id, product_name, generic_name, dosage_form, product_id IS NULL AS is_new
FROM dim_product
FULL JOIN (
    SELECT DISTINCT product_name, g.generic_name, dosage_form
    FROM batch_sheet JOIN correct_generic_names AS g USING (source_file, source_row)
    WHERE length(product_name) <= 255 AND length(g.generic_name) <= 255 AND dosage_form IN (
        'CAPSULE', 'FILM-COATED TABLET', 'TABLET', 'SUSTAINED-RELEASE TABLET', 'EXTENDED RELEASE TABLET',
        'BILAYER TABLET', 'ENTERIC-COATED TABLET', 'MODIFIED RELEASE TABLET'
    )
) USING (product_name, generic_name, dosage_form)
