-- uses: runs
SELECT * EXCLUDE (dry_blending_units) FROM (
    PIVOT runs ON stage IN ('dry_blending', 'compression', 'coating', 'encapsulation')
    USING max(day) AS date, max(yield_pct) AS yield, max(actual_output_units) AS units
    GROUP BY jo_id
)
