-- uses: targets_as_of
WITH judged AS (
    SELECT jo_id, stage, below_target FROM targets_as_of JOIN fact_batch_production USING (fact_id, stage)
    WHERE below_target IS NOT NULL
)
SELECT generic_name, dosage_form, leg,
    count(*) AS batch_count,
    count(*) FILTER (u.below_target) AS upstream_low_count,
    count(*) FILTER (d.below_target) AS downstream_low_count,
    count(*) FILTER (u.below_target AND d.below_target) AS both_low_count,
    100 * both_low_count / nullif(upstream_low_count, 0) AS low_after_low_pct,
    100 * (downstream_low_count - both_low_count) / nullif(batch_count - upstream_low_count, 0) AS low_after_met_pct
FROM (
    VALUES ('blend_to_compression', 'dry_blending', 'compression'),
        ('compression_to_coating', 'compression', 'coating'),
        ('blend_to_encapsulation', 'dry_blending', 'encapsulation')
) AS legs (leg, upstream, downstream)
JOIN judged AS u ON u.stage = upstream
JOIN judged AS d ON d.stage = downstream AND d.jo_id = u.jo_id
JOIN dim_job_order AS j ON j.jo_id = u.jo_id
JOIN dim_product USING (product_id)
GROUP BY generic_name, dosage_form, leg
