SELECT stage, dosage_form, target_id, effective_date, CAST(target_yield_pct * 0.01 AS DECIMAL(6, 4)) AS target_yield
FROM dim_stage_target
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY stage, dosage_form)
