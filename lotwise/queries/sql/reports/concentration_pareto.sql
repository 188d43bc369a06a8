-- uses: runs
SELECT generic_name, total_units,
    round(total_units * 10000 / sum(total_units) OVER ()) / 100 AS pct_of_total,
    round(sum(total_units) OVER ranked * 10000 / sum(total_units) OVER ()) / 100 AS cumulative_pct,
    CAST(count(*) OVER ranked AS INTEGER) AS rank,
    regexp_replace(generic_name, '(?s)^(.{35}).+', '\1...') AS generic_short
FROM (
    SELECT generic_name, CAST(sum(j.batch_size) AS BIGINT) AS total_units
    FROM runs JOIN dim_job_order AS j USING (jo_id)
    WHERE stage = 'dry_blending' AND year(day) = 2025
    GROUP BY generic_name
)
WINDOW ranked AS (ORDER BY total_units DESC, generic_name)
QUALIFY rank <= 20
