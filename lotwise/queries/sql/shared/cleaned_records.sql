-- uses: cleaning_runs, filled_yields, correct_generic_names
-- The last entry of each job order and product in each run, cleaned, with the number of its copies.
SELECT
    r.* EXCLUDE (
        received_at, generic_name, compression_yield, encapsulation_yield, coating_yield,
        compression_status, encapsulation_status, coating_status
    ),
    g.generic_name,
    f.* EXCLUDE (mode, source_file, source_row),
    coalesce(r.compounding_yield > 1, false) AS compounding_overage,
    coalesce(r.encapsulation_yield > 1, false) AS encapsulation_overage,
    count(*) OVER (PARTITION BY r.mode, run, jo_number, product_name) AS copies
FROM cleaning_runs AS r
JOIN correct_generic_names AS g USING (source_file, source_row)
JOIN (
    PIVOT filled_yields ON stage IN ('compression', 'encapsulation', 'coating')
    USING max(stage_yield) AS yield, max(status) AS status, max(yield_source) AS source
    GROUP BY mode, source_file, source_row
) AS f USING (mode, source_file, source_row)
QUALIFY row_number() OVER (
    PARTITION BY r.mode, run, jo_number, product_name ORDER BY r.source_file DESC, r.source_row DESC
) = 1
