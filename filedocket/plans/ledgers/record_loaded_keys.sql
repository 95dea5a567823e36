WITH entries AS (
  SELECT ledger, file_key, false AS added FROM {{feed_loads archive}}
  UNION ALL
  SELECT DISTINCT CASE file_type WHEN 'student' THEN 'student' ELSE 'grade' END, file_key, true
  FROM {{pending_rows archive}}
)
SELECT ledger, file_key, count(*) AS entries, bool_or(added) AS added
FROM entries
GROUP BY ALL
