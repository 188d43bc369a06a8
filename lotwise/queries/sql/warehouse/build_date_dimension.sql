SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, CAST(day AS DATE) AS full_date,
    CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter, CAST(month(day) AS INTEGER) AS month,
    monthname(day) AS month_name, CAST(weekofyear(day) AS INTEGER) AS week_number,
    CAST(isodow(day) AS INTEGER) AS day_of_week, dayname(day) AS day_name, isodow(day) >= 6 AS is_weekend,
    count(fact_id) AS fact_rows
FROM generate_series(DATE '2023-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (day)
LEFT JOIN fact_batch_production AS f ON f.date_id = CAST(strftime(day, '%Y%m%d') AS INTEGER)
GROUP BY day
