-- uses: runs
SELECT strftime(day, '%Y-%m') AS month, strftime(day, '%b') AS month_short, dosage_form,
    CAST(sum(j.batch_size) AS BIGINT) AS total_units
FROM runs JOIN dim_job_order AS j USING (jo_id)
WHERE stage = 'dry_blending' AND year(day) = 2025
GROUP BY ALL
