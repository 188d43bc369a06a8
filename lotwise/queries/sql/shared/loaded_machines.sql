-- uses: accepted_records, machine_cells
-- The machines that a load offers, each in its last role in the last accepted file that names it.
SELECT machine_name, machine_type, stage
FROM machine_cells SEMI JOIN (SELECT * FROM accepted_records WHERE mode = 'by file') USING (source_file, source_row)
QUALIFY row_number() OVER (PARTITION BY machine_name ORDER BY source_file DESC, role DESC) = 1
