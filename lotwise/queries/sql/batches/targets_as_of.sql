-- uses: runs
SELECT fact_id, r.stage, r.dosage_form, yield_pct, target_id, target_yield_pct,
    yield_pct * 100 < target_yield_pct AS below_target
FROM runs AS r
LEFT JOIN dim_stage_target AS t ON t.stage = r.stage AND t.dosage_form = r.dosage_form AND t.effective_date <= r.day
QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY effective_date DESC) = 1
