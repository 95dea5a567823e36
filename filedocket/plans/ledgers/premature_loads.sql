WITH first_loads AS (
  SELECT file_key, min(loaded_at) AS first_loaded_at
  FROM {{feed_loads archive}}
  WHERE loaded_at IS NOT NULL
    AND file_key IN (SELECT file_key FROM archive_listing WHERE file_type IN ('student', 'course_grade'))
  GROUP BY ALL
), first_markers AS (
  SELECT file_key, min(marker_at) AS confirmed_at FROM {{confirmations archive_listing}} GROUP BY ALL
)
SELECT *
FROM first_loads
LEFT JOIN first_markers USING (file_key)
WHERE confirmed_at IS NULL OR confirmed_at > first_loaded_at
