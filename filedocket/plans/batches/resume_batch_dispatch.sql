WITH unloaded AS (
  SELECT DISTINCT file_type, file_key
  FROM import_listing
  ANTI JOIN {{feed_loads import}} USING (file_key)
  WHERE file_type IN ('student', 'course_grade') AND file_key IS NOT NULL
), indexed AS (
  SELECT *, (row_number() OVER (PARTITION BY file_type ORDER BY file_key) - 1) // 10 AS batch_index
  FROM unloaded
)
SELECT file_type || 's_' || batch_index AS batch_name,
       list(file_key ORDER BY file_key) AS file_keys,
       CASE WHEN row_number() OVER (ORDER BY file_type <> 'student', batch_index) <= count(*) OVER () // 2
            THEN 1 ELSE 2 END AS attempt
FROM indexed
GROUP BY file_type, batch_index
