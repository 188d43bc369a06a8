-- uses: load_star_schema
-- The totals by blending month, generic and form: of the stored warehouse, and after loading the sheets into it.
WITH loaded_orders AS (
    SELECT DISTINCT jo_number, generic_name, dosage_form, batch_size FROM loaded_runs WHERE mode = 'by file'
),
stored_orders AS (
    SELECT jo_number, generic_name, dosage_form, batch_size FROM dim_job_order JOIN dim_product USING (product_id)
),
job_orders AS (
    SELECT false AS is_loaded, * FROM stored_orders
    UNION ALL SELECT true, * FROM stored_orders ANTI JOIN loaded_orders USING (jo_number)
    UNION ALL SELECT true, * FROM loaded_orders
),
stages AS (
    SELECT false AS is_loaded, jo_number, stage, day, actual_output_units, CAST(points AS HUGEINT) AS points
    FROM runs JOIN dim_job_order USING (jo_id)
    UNION ALL
    SELECT true, jo_number, stage, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE), actual_output_units,
        CAST(round(yield_pct * 10000) AS HUGEINT)
    FROM load_star_schema
),
outcomes AS (
    SELECT is_loaded, generic_name, dosage_form, batch_size,
        max(day) FILTER (stage = 'dry_blending') AS blended_on,
        max(points) FILTER (stage = 'dry_blending') AS blended,
        max(points) FILTER (stage = 'compression') AS pressed,
        max(points) FILTER (stage = 'coating') AS coated,
        max(points) FILTER (stage = 'encapsulation') AS filled,
        max({'day': day, 'units': actual_output_units, 'points': points}) FILTER (stage = CASE
            WHEN dosage_form = 'CAPSULE' THEN 'encapsulation'
            WHEN dosage_form IN ('TABLET', 'BILAYER TABLET') THEN 'compression'
            ELSE 'coating'
        END) AS last_run
    FROM job_orders LEFT JOIN stages USING (is_loaded, jo_number)
    GROUP BY is_loaded, jo_number, generic_name, dosage_form, batch_size
)
SELECT is_loaded, coalesce(strftime(blended_on, '%Y-%m'), 'undated') AS month, generic_name, dosage_form,
    count(*) AS batch_count,
    CAST(sum(batch_size) AS BIGINT) AS planned_units,
    CAST(coalesce(sum(last_run.units), 0) AS BIGINT) AS output_units,
    avg(last_run.points) / 10000 AS avg_final_yield,
    count(last_run.day - blended_on) AS timed_count,
    CAST(coalesce(sum(last_run.day - blended_on), 0) AS BIGINT) AS lead_days,
    sum(batch_size * (
        coalesce(10000 - blended, 0) * 100000000
        + coalesce(blended, 10000) * (coalesce(10000 - pressed, 0) + coalesce(10000 - filled, 0)) * 10000
        + coalesce(blended, 10000) * coalesce(pressed, 10000) * coalesce(10000 - coated, 0)
    )) / 1e12 AS loss_units
FROM outcomes
GROUP BY ALL
