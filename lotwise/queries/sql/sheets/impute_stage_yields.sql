-- uses: filled_yields
SELECT source_file, source_row, stage, status, stage_yield, yield_source FROM filled_yields WHERE mode = 'together'
