-- uses: lead_times
WITH timed AS (SELECT * FROM lead_times WHERE lead_time_days >= 0),
calendar AS (
    SELECT dosage_form,
        CAST(unnest((SELECT generate_series(min(start_date), max(end_date), INTERVAL 1 DAY) FROM timed)) AS DATE)
            AS full_date
    FROM (SELECT DISTINCT dosage_form FROM timed)
)
SELECT c.dosage_form, full_date,
    count(*) FILTER (start_date = full_date) AS started,
    count(*) FILTER (end_date = full_date) AS finished,
    count(*) FILTER (end_date > full_date) AS in_progress,
    avg(lead_time_days) FILTER (start_date = full_date) AS avg_lead_time_days
FROM calendar AS c LEFT JOIN timed AS t ON t.dosage_form = c.dosage_form AND full_date BETWEEN start_date AND end_date
GROUP BY ALL
