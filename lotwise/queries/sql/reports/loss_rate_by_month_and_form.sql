-- uses: stage_losses, batch_final_output, runs
SELECT strftime(day, '%Y-%m') AS month, o.dosage_form, count(*) AS batch_count,
    CAST(sum(loss) AS DOUBLE) AS loss_units, CAST(sum(final_output_units) AS BIGINT) AS output_units,
    100 * loss_units / nullif(output_units, 0) AS loss_rate_pct
FROM (SELECT jo_id, sum(loss) AS loss FROM stage_losses GROUP BY jo_id)
JOIN batch_final_output AS o USING (jo_id)
JOIN runs USING (jo_id)
WHERE stage = 'dry_blending' AND day IS NOT NULL AND final_output_units IS NOT NULL
GROUP BY 1, 2
