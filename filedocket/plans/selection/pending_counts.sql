-- How many files of each type are pending in feed {0}.
SELECT '{0}' AS feed,
       count(*) FILTER (file_type = 'student') AS student_files,
       count(*) FILTER (file_type = 'course_grade') AS grade_files,
       count(*) AS file_count
FROM {{pending_rows {0}}}
