-- uses: batch_final_output, stage_losses, runs
SELECT *, CAST(row_number() OVER (ORDER BY total_loss_units DESC, generic_name) AS INTEGER) AS loss_rank,
    loss_rank <= 15 AND low_yield_count * 2 > batch_count AS combined_risk
FROM (
    SELECT p.generic_name, count(*) AS batch_count, CAST(sum(j.batch_size) AS BIGINT) AS planned_units,
        count(*) FILTER (final_yield < 0.96) AS low_yield_count,
        count(*) FILTER (final_date - b.day > 21) AS late_count,
        CAST(coalesce(round(sum(loss)), 0) AS BIGINT) AS total_loss_units
    FROM dim_job_order AS j
    JOIN dim_product AS p USING (product_id)
    JOIN batch_final_output USING (jo_id)
    LEFT JOIN (SELECT jo_id, sum(loss) AS loss FROM stage_losses GROUP BY jo_id) USING (jo_id)
    LEFT JOIN (SELECT jo_id, day FROM runs WHERE stage = 'dry_blending') AS b USING (jo_id)
    GROUP BY p.generic_name
)
