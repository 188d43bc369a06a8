-- uses: machine_usage_vs_yield
SELECT stage, machine_name, avg_yield_pct, batch_count,
    CAST(row_number() OVER (PARTITION BY stage ORDER BY avg_yield_pct, machine_name) AS INTEGER) AS yield_rank,
    CAST(row_number() OVER (PARTITION BY stage ORDER BY batch_count DESC, machine_name) AS INTEGER) AS usage_rank
FROM machine_usage_vs_yield
