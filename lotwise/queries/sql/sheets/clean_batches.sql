-- uses: cleaned_records
SELECT source_file, source_row, jo_number, product_name, generic_name, dosage_form, batch_size, lot_number,
    granulator, blender, compounding_date, compounding_yield, compounding_status,
    compression_machine, compression_date, compression_units, compression_yield, compression_status, compression_source,
    encapsulation_machine, encapsulation_date, encapsulation_units, encapsulation_yield, encapsulation_status,
    encapsulation_source,
    coating_machine, coating_date, coating_units, coating_yield, coating_status, coating_source,
    compounding_overage, encapsulation_overage
FROM cleaned_records
WHERE mode = 'together'
