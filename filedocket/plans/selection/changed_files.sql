WITH changed AS {{snapshot_diff}},
marker AS (SELECT * FROM changed WHERE file_type = 'legacy_transcript'),
qualifying AS (
  SELECT * FROM changed
  WHERE file_type = 'student' AND (district IS NULL OR district IN (SELECT district FROM marker))
  UNION ALL
  SELECT * FROM changed
  WHERE file_type = 'course_grade'
    AND EXISTS (
      SELECT 1 FROM marker
      WHERE marker.district = changed.district AND marker.last_modified > changed.last_modified
    )
)
SELECT district, file_name, file_type, last_modified, file_key
FROM {{newest_rows qualifying}}
WHERE last_modified IS NOT NULL
