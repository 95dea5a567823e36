WITH chosen AS {{changed_files}}
SELECT 1 AS run_no,
       row_number() OVER (ORDER BY chosen.district NULLS LAST, file_type) AS record_no,
       nullif(district, '') AS district,
       nullif(file_name, '') AS file_name,
       file_type,
       last_modified,
       nullif(file_key, '') AS file_key,
       NULL AS status
FROM chosen
UNION ALL
SELECT run_no, 0, NULL, NULL, NULL, NULL, NULL, 'end process'
FROM (VALUES (1), (2)) AS runs (run_no)
WHERE run_no = 2 OR NOT EXISTS (SELECT 1 FROM chosen)
