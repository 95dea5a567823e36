WITH listed AS (
  SELECT *, CASE file_type WHEN 'student' THEN 'student' WHEN 'course_grade' THEN 'grade' END AS ledger
  FROM {{all_listings}}
), recorded AS (
  SELECT feed, ledger, file_key,
         count(*) AS entries,
         count(DISTINCT loaded_at) AS load_times,
         count(*) FILTER (qa_passed) AS passes,
         count(*) FILTER (NOT qa_passed) AS failures
  FROM {{all_loads}}
  WHERE file_key IS NOT NULL
  GROUP BY ALL
), findings AS (
  SELECT *, 'unlisted' AS finding FROM recorded ANTI JOIN listed USING (feed, file_key)
  UNION ALL
  SELECT *, 'wrong_ledger'
  FROM (FROM recorded SEMI JOIN listed USING (feed, file_key))
  ANTI JOIN listed USING (feed, ledger, file_key)
  UNION ALL
  SELECT *, 'reloaded' FROM recorded WHERE load_times > 1
  UNION ALL
  SELECT *, 'never_passed' FROM recorded WHERE failures > 0 AND passes = 0
)
SELECT feed, ledger, file_key, finding, entries FROM findings
