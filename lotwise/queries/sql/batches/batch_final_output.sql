-- uses: runs, routed_products
SELECT j.jo_id, p.dosage_form, p.final_stage,
    actual_output_units AS final_output_units, yield_pct AS final_yield, day AS final_date
FROM dim_job_order AS j
JOIN routed_products AS p USING (product_id)
LEFT JOIN runs AS r ON r.jo_id = j.jo_id AND r.stage = p.final_stage
