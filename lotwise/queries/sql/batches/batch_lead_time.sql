-- uses: lead_times
SELECT fact_id, jo_id, dosage_form, start_date, end_date, lead_time_days FROM lead_times
