-- uses: accepted_records, unpivot_stages, filled_yields
-- The five fact rows that each job order's last accepted record gives.
SELECT
    e.mode, e.jo_number, u.stage, product_name, generic_name, dosage_form, lot_number, batch_size,
    machine_name, date_id, actual_output_units,
    coalesce(u.yield_pct, round(CAST(CAST(stage_yield AS VARCHAR) AS DECIMAL(38, 20)) * 10000) / 10000) AS yield_pct,
    CASE WHEN u.stage = 'dry_blending' THEN 'RECORDED' ELSE f.yield_source END AS yield_source,
    CASE u.stage
        WHEN 'dry_blending' THEN compounding_overage
        WHEN 'encapsulation' THEN encapsulation_overage
        ELSE false
    END AS is_overage,
    e.source_file
FROM (
    SELECT * FROM accepted_records
    QUALIFY row_number() OVER (PARTITION BY mode, jo_number ORDER BY source_file DESC, source_row DESC) = 1
) AS e
JOIN unpivot_stages AS u USING (source_file, source_row)
LEFT JOIN filled_yields AS f USING (mode, source_file, source_row, stage)
