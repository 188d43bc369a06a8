-- uses: stage_losses, latest_targets
SELECT generic_name, stage, count(*) AS below_target_count,
    CAST(round(sum(input_units * (target_yield - yield_pct))) AS BIGINT) AS recoverable_units
FROM stage_losses JOIN dim_product USING (product_id) JOIN latest_targets USING (stage, dosage_form)
WHERE yield_pct < target_yield
GROUP BY ALL
