SELECT * EXCLUDE (received_at) FROM batch_sheet
QUALIFY row_number() OVER (PARTITION BY jo_number, product_name ORDER BY source_file DESC, source_row DESC) = 1
