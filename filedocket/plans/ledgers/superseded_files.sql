SELECT DISTINCT ON (upload) upload.*, newer.last_modified AS superseded_at, newer.file_key AS superseded_by
FROM archive_listing AS upload
JOIN archive_listing AS newer
  ON newer.district = upload.district
 AND newer.file_type = upload.file_type
 AND newer.last_modified > upload.last_modified
WHERE upload.file_type IN ('student', 'course_grade')
  AND newer.file_key IN (SELECT file_key FROM {{feed_loads archive}} WHERE qa_passed)
ORDER BY superseded_at, superseded_by
