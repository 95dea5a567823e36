WITH dated AS (
  SELECT CAST(date_trunc('month', last_modified) AS DATE) AS run_month, *
  FROM archive_listing
  WHERE last_modified IS NOT NULL
)
SELECT DISTINCT ON (run_month, district, file_type)
       run_month, district, file_name, file_type, last_modified, file_key
FROM dated
WHERE (file_type = 'student' AND district IS NULL)
   OR (file_type IN ('student', 'course_grade') AND EXISTS (
        SELECT 1 FROM dated AS marker
        WHERE marker.file_type = 'legacy_transcript'
          AND marker.run_month = dated.run_month
          AND marker.district = dated.district
          AND (dated.file_type = 'student' OR marker.last_modified > dated.last_modified)
      ))
ORDER BY last_modified DESC, file_size DESC NULLS FIRST, file_key NULLS LAST, file_name NULLS LAST
