-- uses: lead_times
SELECT factor, factor_value, count(*) AS batch_count, count(*) FILTER (lead_time_days > 21) AS late_count,
    100 * late_count / batch_count AS late_pct,
    100 * late_count / (SELECT nullif(count(*), 0) FROM lead_times WHERE lead_time_days > 21) AS share_of_late_pct
FROM (
    UNPIVOT (
        SELECT lead_time_days, strftime(start_date, '%Y-%m') AS month, machine_name AS machine, generic_name AS generic
        FROM lead_times
    )
    ON month, machine, generic INTO NAME factor VALUE factor_value
)
GROUP BY factor, factor_value
