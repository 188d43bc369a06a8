-- uses: runs
SELECT generic_name, leg, len(waits) AS batch_count, list_avg(waits) AS avg_days,
    waits[(len(waits) + 1) // 2] AS median_days, waits[(9 * len(waits) + 9) // 10] AS p90_days, waits[-1] AS max_days
FROM (
    SELECT p.generic_name, leg, list_sort(list(CAST(b.day - a.day AS INTEGER))) AS waits
    FROM (
        VALUES ('blend_to_compression', 'dry_blending', 'compression'),
            ('compression_to_coating', 'compression', 'coating'),
            ('blend_to_encapsulation', 'dry_blending', 'encapsulation')
    ) AS legs (leg, earlier, later)
    JOIN runs AS a ON a.stage = earlier AND a.day IS NOT NULL
    JOIN runs AS b ON b.stage = later AND b.day IS NOT NULL AND b.jo_id = a.jo_id
    JOIN dim_job_order AS j ON j.jo_id = a.jo_id
    JOIN dim_product AS p ON p.product_id = j.product_id
    GROUP BY ALL
)
