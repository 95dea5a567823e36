SELECT DISTINCT event_id, district, file_type, file_key, event_time, event_time + INTERVAL 168 HOUR AS due_at
FROM archive_events AS upload
WHERE event_kind = 'put'
  AND file_type IN ('student', 'course_grade')
  AND district IS NOT NULL
  AND due_at < (SELECT max(event_time) FROM archive_events)
  AND NOT EXISTS (
    SELECT 1 FROM archive_events AS marker
    WHERE marker.event_kind = 'put'
      AND marker.file_type = 'legacy_transcript'
      AND marker.district = upload.district
      AND marker.event_time > upload.event_time
      AND marker.event_time <= upload.event_time + INTERVAL 168 HOUR
  )
