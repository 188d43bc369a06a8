-- uses: runs
SELECT generic_name,
    count(*) FILTER (quarter(day) <= 2) AS h1_batches, count(*) FILTER (quarter(day) > 2) AS h2_batches,
    count(*) AS total_batches, h2_batches - h1_batches AS growth,
    round(growth * 1000 / nullif(h1_batches, 0)) / 10 AS growth_pct,
    regexp_replace(generic_name, '(?s)^(.{40}).+', '\1...') AS generic_short
FROM runs
WHERE stage = 'dry_blending' AND year(day) = 2025
GROUP BY generic_name
HAVING total_batches >= 10
ORDER BY growth_pct DESC NULLS FIRST, generic_name
LIMIT 15
