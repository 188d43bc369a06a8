-- uses: lead_times
SELECT generic_name, round(sum(lead_time_days) * 10 / count(*)) / 10 AS avg_lead_time_days, count(*) AS batch_count,
    regexp_replace(generic_name, '(?s)^(.{40}).+', '\1...') AS generic_short
FROM lead_times
GROUP BY generic_name
HAVING batch_count >= 5
ORDER BY avg_lead_time_days DESC, generic_name
LIMIT 15
