SELECT target_id, stage, dosage_form, effective_date, target_yield_pct, notes, false AS is_new FROM dim_stage_target
UNION ALL
SELECT NULL, stage, dosage_form, effective_date, CAST(target AS DECIMAL(5, 2)), 'Standard target', true
FROM (
    SELECT stage, target, DATE '2025-07-01' AS effective_date, unnest([
        'CAPSULE', 'FILM-COATED TABLET', 'TABLET', 'SUSTAINED-RELEASE TABLET', 'EXTENDED RELEASE TABLET',
        'BILAYER TABLET', 'ENTERIC-COATED TABLET', 'MODIFIED RELEASE TABLET'
    ]) AS dosage_form
    FROM (VALUES ('dry_blending', 98), ('compression', 97), ('coating', 96), ('encapsulation', 97))
        AS standard (stage, target)
)
ANTI JOIN dim_stage_target USING (stage, dosage_form, effective_date)
WHERE CASE stage
    WHEN 'compression' THEN dosage_form <> 'CAPSULE'
    WHEN 'encapsulation' THEN dosage_form = 'CAPSULE'
    WHEN 'coating' THEN dosage_form NOT IN ('CAPSULE', 'TABLET', 'BILAYER TABLET')
    ELSE true
END
