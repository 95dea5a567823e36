WITH changed AS {{snapshot_diff}},
qualifying AS (
  SELECT * FROM changed
  WHERE file_type IN ('student', 'course_grade')
    AND EXISTS (
      SELECT 1 FROM changed AS marker
      WHERE marker.file_type = 'legacy_transcript'
        AND marker.district = changed.district
        AND marker.last_modified > changed.last_modified
    )
)
SELECT district, file_name, file_type, last_modified, file_key
FROM {{newest_rows qualifying}}
