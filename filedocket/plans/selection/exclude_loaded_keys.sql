SELECT DISTINCT *
FROM archive_listing AS listed
WHERE file_type IN ('student', 'course_grade')
  AND NOT EXISTS (
    SELECT 1 FROM {{feed_loads archive}} AS entry WHERE entry.file_key IS NOT DISTINCT FROM listed.file_key
  )
