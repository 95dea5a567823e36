-- Every distinct data file of table {0} with every marker that confirms it.
SELECT DISTINCT upload.*, marker.last_modified AS marker_at, marker.file_key AS marker_key
FROM {0} AS upload
JOIN {0} AS marker ON marker.district = upload.district AND marker.last_modified > upload.last_modified
WHERE upload.file_type IN ('student', 'course_grade')
  AND marker.file_type = 'legacy_transcript'
  AND date_diff('month', upload.last_modified, marker.last_modified) <= 6
