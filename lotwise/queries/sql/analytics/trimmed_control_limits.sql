-- uses: runs
WITH RECURSIVE passes AS (
    SELECT product_id, stage, count(*) AS batch_count, list(CAST(points AS HUGEINT)) AS kept
    FROM runs
    WHERE points IS NOT NULL
    GROUP BY product_id, stage
    HAVING batch_count >= 20
    UNION ALL
    SELECT product_id, stage, batch_count, inside
    FROM (
        SELECT *, [
            one FOR one IN kept
            IF (n * one - total) * (n * one - total) * (n - 1) <= 9 * n * (n * squares - total * total)
        ] AS inside
        FROM (
            SELECT *, len(kept) AS n, list_sum(kept) AS total, list_sum([one * one FOR one IN kept]) AS squares
            FROM passes
        )
    )
    WHERE len(inside) < n
)
SELECT product_id, stage, batch_count, n AS kept_count, total / (n * 10000) AS centre,
    centre - 3 * deviation AS lower_limit, centre + 3 * deviation AS upper_limit
FROM (
    SELECT *, len(kept) AS n, list_sum(kept) AS total,
        sqrt((n * list_sum([one * one FOR one IN kept]) - total * total) / (n * (n - 1))) / 10000 AS deviation
    FROM passes
    QUALIFY row_number() OVER (PARTITION BY product_id, stage ORDER BY n) = 1
)
