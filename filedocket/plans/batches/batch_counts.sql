WITH counts AS {{publish_all_feeds}},
lengths AS (
  SELECT feed, 'students' AS dataset, student_files AS file_count FROM counts
  UNION ALL
  SELECT feed, 'course_grades', grade_files FROM counts
), selectors (selector) AS (
  VALUES ('all'), ('students'), ('course_grades'), ('students,course_grades'), ('ALL'), ('import')
)
SELECT feed, selector, dataset, file_count, (file_count + 9) // 10 AS batch_count
FROM lengths
JOIN selectors ON contains(selector, 'all') OR contains(selector, dataset)
