-- uses: lead_times
SELECT dosage_form, round(sum(lead_time_days) * 10 / count(*)) / 10 AS avg_lead_time_days, count(*) AS batch_count
FROM lead_times
GROUP BY ALL
