WITH uploads AS (
  SELECT DISTINCT ON (district, file_type, last_modified) * EXCLUDE (file_name)
  FROM archive_listing
  WHERE file_type IN ('student', 'course_grade')
    AND district IS NOT NULL AND last_modified IS NOT NULL AND file_size IS NOT NULL
  ORDER BY file_size DESC, file_key NULLS LAST
)
SELECT *, median(file_size) OVER earlier AS usual_size
FROM uploads
WINDOW earlier AS (
  PARTITION BY district, file_type ORDER BY last_modified ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier >= 3 AND file_size < usual_size / 2
