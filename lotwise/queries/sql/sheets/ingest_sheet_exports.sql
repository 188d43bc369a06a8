SELECT source_file, source_row, nullif(COLUMNS(* EXCLUDE (source_file, source_row, received_at)), '') FROM batch_sheet
