WITH closings AS (
  SELECT DISTINCT district, last_modified AS marker_at
  FROM archive_listing
  WHERE file_type = 'legacy_transcript' AND district IS NOT NULL AND last_modified IS NOT NULL
), parts AS (
  SELECT district, marker_at, file_type,
         count(*) AS files,
         first(file_key ORDER BY last_modified DESC, file_size DESC NULLS FIRST, file_key NULLS LAST) AS newest
  FROM {{marker_confirmed_files}}
  GROUP BY ALL
)
SELECT district,
       marker_at,
       coalesce(students.files, 0) AS student_files,
       coalesce(grades.files, 0) AS grade_files,
       students.newest AS student_key,
       grades.newest AS grade_key,
       CASE WHEN student_files > 0 AND grade_files > 0 THEN 'complete'
            WHEN student_files > 0 THEN 'student_only'
            WHEN grade_files > 0 THEN 'grade_only'
            ELSE 'empty' END AS completeness
FROM closings
LEFT JOIN (FROM parts WHERE file_type = 'student') AS students USING (district, marker_at)
LEFT JOIN (FROM parts WHERE file_type = 'course_grade') AS grades USING (district, marker_at)
