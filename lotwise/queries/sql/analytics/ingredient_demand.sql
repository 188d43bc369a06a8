-- uses: runs
WITH parts AS (
    SELECT product_id,
        unnest(regexp_split_to_array(replace(upper(generic_name), 'ẞ', 'SS'), '[+&;]|\b(AND|WITH)\b')) AS part
    FROM dim_product
),
wordings AS (
    SELECT product_id, [
        CASE word WHEN 'HCL' THEN 'HYDROCHLORIDE' WHEN 'HBR' THEN 'HYDROBROMIDE' ELSE word END
        FOR word IN regexp_extract_all(part, '[\p{L}\p{N}]+')
        IF NOT regexp_full_match(word, 'AS|MICRONI[SZ]ED|ANHYDROUS|(HEMI|MONO|SESQUI|DI|TRI)HYDRATE|BP|EP|USP')
    ] AS words
    FROM parts
),
ingredients AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) > 1 AS is_combination
    FROM (
        SELECT DISTINCT product_id, min(array_to_string(words, ' ')) OVER (PARTITION BY list_sort(words)) AS ingredient
        FROM wordings WHERE len(words) > 0
    )
),
blended AS (
    SELECT r.product_id, year(day) || '-Q' || quarter(day) AS quarter, j.batch_size AS units,
        sum(j.batch_size) OVER (PARTITION BY year(day), quarter(day)) AS of_quarter
    FROM runs AS r JOIN dim_job_order AS j USING (jo_id)
    WHERE stage = 'dry_blending' AND day IS NOT NULL
)
SELECT ingredient, quarter,
    count(*) AS batch_count,
    count(DISTINCT product_id) AS product_count,
    CAST(sum(if(is_combination, 0, units)) AS BIGINT) AS single_units,
    CAST(sum(if(is_combination, units, 0)) AS BIGINT) AS combination_units,
    100 * sum(units) / max(of_quarter) AS exposure_pct
FROM blended JOIN ingredients USING (product_id)
GROUP BY ingredient, quarter
