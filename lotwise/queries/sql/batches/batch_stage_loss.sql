-- uses: stage_losses
SELECT jo_id,
    CAST(sum(loss) FILTER (stage = 'dry_blending') AS DOUBLE) AS dry_blending_loss,
    CAST(sum(loss) FILTER (stage = 'compression') AS DOUBLE) AS compression_loss,
    CAST(sum(loss) FILTER (stage = 'coating') AS DOUBLE) AS coating_loss,
    CAST(sum(loss) FILTER (stage = 'encapsulation') AS DOUBLE) AS encapsulation_loss,
    CAST(sum(loss) AS DOUBLE) AS total_loss
FROM stage_losses
GROUP BY jo_id
