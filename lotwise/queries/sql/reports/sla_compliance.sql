-- uses: lead_times
SELECT dosage_form, if(lead_time_days > 21, 'Exceeded 21 Days', 'Within 21 Days') AS sla_status,
    count(*) AS batch_count, round(count(*) * 1000 / of_form) / 10 AS pct
FROM (SELECT *, count(*) OVER (PARTITION BY dosage_form) AS of_form FROM lead_times)
GROUP BY dosage_form, sla_status, of_form
