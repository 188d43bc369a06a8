SELECT source_file, source_row, granulator, blender,
    replace(upper(COLUMNS('_machine$')), 'ẞ', 'SS'), replace(upper(COLUMNS('_status$')), 'ẞ', 'SS')
FROM batch_sheet
