-- uses: monthly_totals_of_batches
SELECT * EXCLUDE (is_loaded) FROM monthly_totals_of_batches WHERE NOT is_loaded
