SELECT feed,
       file_key,
       count(*) FILTER (ledger = 'student') AS student_entries,
       count(*) FILTER (ledger = 'grade') AS grade_entries,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM {{all_loads}}
GROUP BY ALL
