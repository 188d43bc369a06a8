-- uses: sheet_cells
-- The cells that name a machine, with the role that their column gives it.
SELECT
    source_file, source_row, column_name, cell_text, role, machine_type, stage,
    CASE WHEN role <= 2 THEN cell_text ELSE replace(upper(cell_text), 'ẞ', 'SS') END AS machine_name
FROM sheet_cells
JOIN (
    VALUES (1, 'granulator', 'granulator', 'wet_granulation'),
        (2, 'blender', 'blender', 'dry_blending'),
        (3, 'compression_machine', 'tabletting', 'compression'),
        (4, 'encapsulation_machine', 'encapsulation', 'encapsulation'),
        (5, 'coating_machine', 'coater', 'coating')
) AS roles (role, column_name, machine_type, stage) USING (column_name)
WHERE NOT regexp_matches(cell_text, '(?i)c/o|logbook')
