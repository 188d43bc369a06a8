-- uses: below_target_rate, yield_by_form_and_stage, machine_yield, yield_underperformers, lead_times, loss_by_stage
WITH findings (report, subject, dosage_form, stage, value) AS (
    SELECT 'below_target_rate', 'ALL', 'ALL', stage, below_target_pct
    FROM below_target_rate WHERE below_target_pct >= 20
    UNION ALL
    SELECT 'yield_by_form_and_stage', 'ALL', dosage_form, stage, avg_yield_pct
    FROM yield_by_form_and_stage WHERE avg_yield_pct < 96
    UNION ALL
    SELECT 'machine_yield', machine_name, 'ALL', stage, avg_yield_pct
    FROM machine_yield WHERE avg_yield_pct < if(stage = 'coating', 96, 97)
    UNION ALL
    SELECT 'yield_underperformers', generic_name, dosage_form, 'ALL', pct_batches_below_96 FROM yield_underperformers
    UNION ALL
    SELECT 'slowest_generics', generic_name, 'ALL', 'ALL', round(sum(lead_time_days) * 10 / count(*)) / 10 AS mean_days
    FROM lead_times GROUP BY generic_name HAVING count(*) >= 5 AND mean_days > 21
    UNION ALL
    SELECT 'concentration_pareto', generic_name, 'ALL', 'ALL',
        round(sum(j.batch_size) * 10000 / sum(sum(j.batch_size)) OVER ()) / 100 AS pct_of_total
    FROM runs JOIN dim_job_order AS j USING (jo_id)
    WHERE stage = 'dry_blending' AND year(day) = 2025
    GROUP BY generic_name QUALIFY pct_of_total > 15
    UNION ALL
    SELECT 'loss_by_stage', 'ALL', 'ALL', stage, total_loss_units
    FROM loss_by_stage QUALIFY total_loss_units = max(total_loss_units) OVER ()
)
SELECT *,
    CASE stage
        WHEN 'dry_blending' THEN 'Dry Blending'
        WHEN 'compression' THEN 'Compression'
        WHEN 'coating' THEN 'Coating'
        WHEN 'encapsulation' THEN 'Encapsulation'
    END AS stage_label,
    subject AS caption
FROM findings
