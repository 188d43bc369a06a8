-- uses: runs
SELECT machine_name, size_from, count(*) AS batch_count, CAST(sum(planned) AS BIGINT) AS planned_units,
    round(count(*) * 1000 / sum(count(*)) OVER (PARTITION BY machine_name)) / 10 AS share_pct
FROM (
    SELECT machine_name, j.batch_size AS planned,
        CAST(list_max([edge FOR edge IN [0, 50000, 100000, 250000, 500000, 1000000] IF edge <= j.batch_size]) AS BIGINT)
            AS size_from
    FROM runs JOIN dim_job_order AS j USING (jo_id)
    WHERE stage = 'dry_blending' AND machine_id IS NOT NULL
)
GROUP BY machine_name, size_from
