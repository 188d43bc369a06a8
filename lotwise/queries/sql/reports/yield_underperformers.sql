-- uses: batch_final_output
SELECT *, CASE WHEN pct_batches_below_96 >= 75 THEN 'Critical' ELSE 'At Risk' END AS underperformance_flag
FROM (
    SELECT generic_name, p.dosage_form,
        count(*) AS total_batches,
        round(sum(final_yield * 10000) / count(final_yield)) / 100 AS avg_yield_pct,
        count(*) FILTER (final_yield < 0.96) AS batches_below_96,
        round(batches_below_96 * 10000 / total_batches) / 100 AS pct_batches_below_96
    FROM batch_final_output
    JOIN dim_job_order USING (jo_id)
    JOIN dim_product AS p USING (product_id)
    SEMI JOIN fact_batch_production USING (jo_id)
    GROUP BY generic_name, p.dosage_form
)
WHERE total_batches >= 3 AND pct_batches_below_96 > 50
