-- uses: stage_losses
SELECT dosage_form, CAST(round(sum(loss)) AS BIGINT) AS total_loss_units
FROM stage_losses JOIN dim_product USING (product_id)
GROUP BY ALL
