SELECT *,
       first_value(file_key) OVER instant AS final_key,
       first_value(file_size) OVER instant AS final_size,
       CASE WHEN final_size > 0 THEN file_size / final_size END AS size_ratio
FROM (SELECT DISTINCT * FROM archive_listing)
WHERE file_type IN ('student', 'course_grade') AND district IS NOT NULL AND last_modified IS NOT NULL
WINDOW instant AS (
  PARTITION BY district, file_type, last_modified
  ORDER BY file_size DESC NULLS FIRST, file_key NULLS LAST, file_name NULLS LAST
)
QUALIFY row_number() OVER instant > 1
