SELECT source_file, source_row, jo_number, product_name,
    count(*) OVER batch AS copies,
    row_number() OVER (batch ORDER BY source_file DESC, source_row DESC) = 1 AS is_kept
FROM batch_sheet
WINDOW batch AS (PARTITION BY jo_number, product_name)
QUALIFY copies > 1
