-- uses: stage_losses, runs
SELECT strftime(day, '%Y-%m') AS month, strftime(day, '%b') AS month_short,
    CAST(round(sum(loss) FILTER (l.stage = 'dry_blending')) AS BIGINT) AS total_loss_units,
    CAST(round(sum(loss)) AS BIGINT) AS all_stage_loss_units
FROM runs AS b JOIN stage_losses AS l USING (jo_id)
WHERE b.stage = 'dry_blending' AND b.points IS NOT NULL AND year(day) = 2025
GROUP BY ALL
