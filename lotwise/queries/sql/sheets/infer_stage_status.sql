-- uses: parsed_sheet
SELECT source_file, source_row,
    CASE
        WHEN compression_status = 'DONE' OR compression_date IS NOT NULL THEN 'DONE'
        WHEN dosage_form = 'CAPSULE' THEN 'NOT REQUIRED'
        ELSE 'PROCESSED OUTSIDE'
    END AS compression_status,
    CASE
        WHEN encapsulation_status = 'DONE' OR encapsulation_date IS NOT NULL THEN 'DONE'
        WHEN dosage_form <> 'CAPSULE' THEN 'NOT REQUIRED'
        ELSE 'PROCESSED OUTSIDE'
    END AS encapsulation_status,
    CASE
        WHEN coating_status = 'DONE' OR coating_date IS NOT NULL THEN 'DONE'
        WHEN dosage_form IN ('CAPSULE', 'TABLET', 'BILAYER TABLET') THEN 'NOT REQUIRED'
        WHEN product_name IN (SELECT product_name FROM coating_exemptions) THEN 'NOT REQUIRED'
        ELSE 'PROCESSED OUTSIDE'
    END AS coating_status
FROM parsed_sheet
