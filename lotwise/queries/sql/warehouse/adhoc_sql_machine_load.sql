-- uses: machine_load
SELECT machine_name, machine_type, stage, batches_processed AS batch_count,
    CAST(row_number() OVER (
        ORDER BY list_position(['wet_granulation', 'dry_blending', 'compression', 'coating', 'encapsulation'], stage),
            batches_processed DESC, machine_type, machine_name
    ) AS INTEGER) AS sort_order
FROM machine_load
