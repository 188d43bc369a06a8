-- uses: lead_times
SELECT strftime(start_date, '%Y-%m') AS month, strftime(start_date, '%b') AS month_short,
    round(sum(lead_time_days) * 10 / count(*)) / 10 AS avg_lead_time_days, count(*) AS batch_count
FROM lead_times
GROUP BY ALL
