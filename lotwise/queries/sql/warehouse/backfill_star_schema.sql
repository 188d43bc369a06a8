-- uses: loaded_runs
SELECT * EXCLUDE (mode) FROM loaded_runs WHERE mode = 'backfill'
