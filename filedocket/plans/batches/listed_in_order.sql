-- The data files of table {0}, each with its work list and its place there.
SELECT file_type || 's' AS dataset,
       row_number() OVER (
         PARTITION BY file_type
         ORDER BY district NULLS LAST, file_key NULLS LAST, last_modified NULLS LAST,
                  file_size NULLS LAST, file_name NULLS LAST
       ) - 1 AS list_pos,
       dataset || '_' || list_pos // 10 AS batch_name,
       *
FROM {0}
WHERE file_type IN ('student', 'course_grade')
