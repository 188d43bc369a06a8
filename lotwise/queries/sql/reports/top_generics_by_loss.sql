-- uses: stage_losses
SELECT generic_name, CAST(round(sum(loss)) AS BIGINT) AS total_loss_units,
    regexp_replace(generic_name, '(?s)^(.{40}).+', '\1...') AS generic_short
FROM stage_losses JOIN dim_product USING (product_id)
GROUP BY generic_name
ORDER BY total_loss_units DESC, generic_name
LIMIT 15
