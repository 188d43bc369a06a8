-- uses: stage_losses
SELECT stage, CAST(round(sum(loss)) AS BIGINT) AS total_loss_units FROM stage_losses GROUP BY ALL
