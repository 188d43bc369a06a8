-- uses: cleaned_records
-- Cleaned records with the outcome of the gate's three checks.
SELECT *,
    jo_number IS NULL OR product_name IS NULL OR generic_name IS NULL OR dosage_form IS NULL OR batch_size IS NULL
        AS lacks_field,
    (compression_status = 'DONE' AND compression_yield IS NULL)
        OR (encapsulation_status = 'DONE' AND encapsulation_yield IS NULL)
        OR (coating_status = 'DONE' AND coating_yield IS NULL) AS lacks_yield,
    coalesce(
        dosage_form NOT IN (
            'CAPSULE', 'FILM-COATED TABLET', 'TABLET', 'SUSTAINED-RELEASE TABLET', 'EXTENDED RELEASE TABLET',
            'BILAYER TABLET', 'ENTERIC-COATED TABLET', 'MODIFIED RELEASE TABLET'
        )
        OR length(jo_number) > 50 OR length(lot_number) > 50 OR length(product_name) > 255 OR length(generic_name) > 255
        OR list_bool_or([
            length(name) > 255 AND NOT regexp_matches(name, '(?i)c/o|logbook')
            FOR name IN [granulator, blender, compression_machine, encapsulation_machine, coating_machine]
        ])
        OR batch_size NOT BETWEEN 1 AND 9999999999
        OR list_bool_or([
            units NOT BETWEEN 0 AND 9999999999 FOR units IN [compression_units, encapsulation_units, coating_units]
        ])
        OR list_bool_or([
            yield NOT BETWEEN 0 AND 1.5
            FOR yield IN [compounding_yield, compression_yield, encapsulation_yield, coating_yield]
        ])
        OR list_bool_or([
            year(day) NOT BETWEEN 2023 AND 2030
            FOR day IN [compounding_date, compression_date, encapsulation_date, coating_date]
        ]),
        false
    ) AS breaks_rule
FROM cleaned_records
