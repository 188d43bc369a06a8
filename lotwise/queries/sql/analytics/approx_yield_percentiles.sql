-- uses: runs
SELECT stage, dosage_form, len(sorted) AS batch_count,
    sorted[(batch_count * 5 + 99) // 100] AS p05,
    sorted[(batch_count * 25 + 99) // 100] AS p25,
    sorted[(batch_count * 50 + 99) // 100] AS p50,
    sorted[(batch_count * 75 + 99) // 100] AS p75,
    sorted[(batch_count * 95 + 99) // 100] AS p95
FROM (SELECT stage, dosage_form, list_sort(list(points / 10000)) AS sorted FROM runs WHERE points >= 0 GROUP BY ALL)
