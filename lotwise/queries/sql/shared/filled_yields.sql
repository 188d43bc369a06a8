-- uses: cleaning_runs, infer_stage_status
-- Each finishing stage of each row with its yield after filling, and where that came from.
WITH stages AS (
    SELECT mode, run, source_file, source_row, product_name, batch_size, sections.*
    FROM cleaning_runs JOIN infer_stage_status AS s USING (source_file, source_row), LATERAL (
        VALUES ('compression', s.compression_status, compression_yield, compression_units),
            ('encapsulation', s.encapsulation_status, encapsulation_yield, encapsulation_units),
            ('coating', s.coating_status, coating_yield, coating_units)
    ) AS sections (stage, status, recorded, units)
),
derived AS (
    SELECT *,
        CASE
            WHEN status <> 'DONE' OR recorded IS NOT NULL THEN 'RECORDED'
            WHEN units IS NOT NULL AND batch_size <> 0 THEN 'DERIVED'
            ELSE 'IMPUTED'
        END AS yield_source,
        CASE WHEN yield_source = 'DERIVED' THEN units / batch_size ELSE recorded END AS known,
        CAST(CAST(known AS VARCHAR) AS DECIMAL(38, 15)) AS digits
    FROM stages
),
rungs AS (
    SELECT *, CASE
        WHEN product_name IS NOT NULL AND batch_size IS NOT NULL AND count(known) OVER of_size > 0
            THEN {total: sum(digits) OVER of_size, n: count(known) OVER of_size}
        WHEN product_name IS NOT NULL AND count(known) OVER of_product > 0
            THEN {total: sum(digits) OVER of_product, n: count(known) OVER of_product}
        ELSE {total: sum(digits) OVER of_run, n: count(known) OVER of_run}
    END AS rung
    FROM derived
    WINDOW of_size AS (PARTITION BY mode, run, stage, product_name, batch_size),
        of_product AS (PARTITION BY mode, run, stage, product_name),
        of_run AS (PARTITION BY mode, run, stage)
)
SELECT mode, source_file, source_row, stage, status, yield_source,
    if(yield_source = 'IMPUTED', CAST(rung.total || 'e6' AS DOUBLE) / (rung.n * 1e6), known) AS stage_yield
FROM rungs
