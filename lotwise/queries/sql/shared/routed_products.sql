-- Every product with the stage that finishes it.
SELECT product_id, product_name, generic_name, dosage_form, CASE
    WHEN dosage_form = 'CAPSULE' THEN 'encapsulation'
    WHEN dosage_form IN ('TABLET', 'BILAYER TABLET') THEN 'compression'
    ELSE 'coating'
END AS final_stage
FROM dim_product
